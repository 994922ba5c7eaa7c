"""Append-only tables whose keys (a cutoff, a micro-batch) can be rewritten.

Nothing is ever deleted. Each write goes to a new attempt folder,
``data/attempt=<id>/<key>=<value>/``, in append mode; after the data is
written, one commit row per key naming the attempt is appended to
``commits/``. Readers take, per key, the latest committed attempt and ignore
everything else, so:

* rewriting a key replaces it for readers and leaves every other key alone;
* a write that stopped half-way has no commit row and is never read;
* a replayed micro-batch commits a second, identical attempt and readers
  still see its rows once.

Attempt ids start with the time in nanoseconds, so their order is the order
of the writes.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTEMPT = "attempt"


def new_attempt() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A table at ``path`` keyed for rewrites by ``key`` (one column)."""

    def __init__(self, path: str, key: str, key_type: T.DataType):
        self.path = path
        self.key = key
        self.key_type = key_type

    @property
    def data_path(self) -> str:
        return posixpath.join(self.path, "data")

    @property
    def commits_path(self) -> str:
        return posixpath.join(self.path, "commits")

    def write(self, df: DataFrame, keys: Sequence) -> str:
        """Append ``df`` (holding the key column) as a new attempt for ``keys``, then commit it."""
        attempt = new_attempt()
        (df.withColumn(ATTEMPT, F.lit(attempt)).write.mode("append")
         .partitionBy(ATTEMPT, self.key).parquet(self.data_path))
        spark = df.sparkSession
        schema = T.StructType([T.StructField(self.key, self.key_type), T.StructField(ATTEMPT, T.StringType())])
        (spark.createDataFrame([(k, attempt) for k in keys], schema).coalesce(1)
         .write.mode("append").parquet(self.commits_path))
        return attempt

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Rows of the latest committed attempt of every key, in ``schema`` order."""
        full = T.StructType([f for f in schema.fields if f.name != self.key]
                            + [T.StructField(ATTEMPT, T.StringType()), T.StructField(self.key, self.key_type)])
        commit_schema = T.StructType([T.StructField(self.key, self.key_type), T.StructField(ATTEMPT, T.StringType())])
        try:
            commits = spark.read.schema(commit_schema).parquet(self.commits_path)
            data = spark.read.schema(full).parquet(self.data_path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return spark.createDataFrame([], schema)
            raise
        # The comparison holds for every attempt. With a filter on this side of the join
        # Spark prunes the scan to the folders of the latest attempts.
        latest = commits.where(F.col(ATTEMPT) > "").groupBy(self.key).agg(F.max(ATTEMPT).alias(ATTEMPT))
        return data.join(latest, [self.key, ATTEMPT]).select(*schema.fieldNames())
