"""Batch and streaming readers for the source tables.

Every reader applies the declared schema, so a table written by another tool
(CSV export, Parquet from a warehouse) comes in with the same types.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lendsight.sources.schemas import SCHEMAS

TABLE_NAMES = ("t_user", "t_loan", "t_click", "t_order", "t_loan_sum")


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of ``table`` inside a folder holding one file or folder per table."""
    return posixpath.join(data_dir.rstrip("/"), f"{table}.{fmt}")


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one source table with its declared schema.

    ``fmt`` is ``parquet`` (the default) or ``csv``; a CSV needs a header row,
    and its header is checked against the schema instead of being trusted.
    """
    schema = SCHEMAS[table]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (reader.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
                .csv(path, header=True, enforceSchema=False, dateFormat="yyyy-MM-dd"))
    return reader.format(fmt).load(path)


def stream_source_path(path: str) -> str:
    """A streaming file source watches a folder; a single file is named by a glob."""
    head, tail = posixpath.split(path.rstrip("/"))
    if "." in tail and not any(ch in tail for ch in "*?[{"):
        return posixpath.join(head, "{" + tail + "}")
    return path


def stream_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a source table as a stream of files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_source_path(path))


@dataclass
class Tables:
    """The five source tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(
                self.spark, table_path(self.data_dir, table, self.fmt), table, self.fmt)
        return self._cache[table]

    @property
    def users(self) -> DataFrame:
        return self["t_user"]

    @property
    def loans(self) -> DataFrame:
        return self["t_loan"]

    @property
    def clicks(self) -> DataFrame:
        return self["t_click"]

    @property
    def orders(self) -> DataFrame:
        return self["t_order"]

    @property
    def loan_sums(self) -> DataFrame:
        return self["t_loan_sum"]


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Tables:
    """Bind the five source tables of ``data_dir``."""
    return Tables(spark, data_dir, fmt)
