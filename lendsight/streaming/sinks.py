"""Replay-safe micro-batch sinks.

Every micro-batch is stored as a committed attempt keyed by its batch id in
a :class:`~lendsight.sources.versioned.VersionedTable`. Structured Streaming
replays a batch after a failure with the same id and the same input; the
replay commits a second attempt for that id and readers take only the latest,
so each input row is read once however often the query stops and restarts.
Nothing is deleted.

Two read modes:

* :func:`read_batches` -- an append table: all batches.
* :func:`read_upserts` -- a table keyed by ``keys`` fed by an aggregation in
  ``update`` mode: each batch holds the new running values of the keys it
  touched, and the current value of a key is its row from the latest batch
  (merge on read, one aggregate keyed by ``keys``).
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendsight.sources.versioned import VersionedTable

BATCH = "batch"


def _table(path: str) -> VersionedTable:
    return VersionedTable(path, BATCH, T.LongType())


class BatchSink:
    """``foreachBatch`` writer of one or more outputs per micro-batch.

    ``outputs`` maps an output folder to a function turning the batch into
    the rows for that folder.
    """

    def __init__(self, outputs: dict[str, Callable[[DataFrame], DataFrame]]):
        self.outputs = outputs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if len(self.outputs) > 1:
            batch = batch.persist()
        try:
            for path, make in self.outputs.items():
                _table(path).write(make(batch).withColumn(BATCH, F.lit(int(batch_id)).cast("long")), [int(batch_id)])
        finally:
            if len(self.outputs) > 1:
                batch.unpersist()


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows appended by an append-mode stream."""
    return _table(path).read(spark, _with_batch(schema)).drop(BATCH)


def read_upserts(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current row per key of an update-mode stream: the one from the latest batch."""
    df = _table(path).read(spark, _with_batch(schema))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
