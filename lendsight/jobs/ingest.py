"""Ingestion jobs: read each raw table with its schema, validate, decode, store.

Accepted rows and the quarantine go below the session's checkpoint folder;
each job returns the stored accepted rows. Event logs are stored partitioned
by year and month, so readers that filter on those columns skip whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendsight.session import scratch_path
from lendsight.sources import ingest as ing
from lendsight.sources.tables import load_tables


def _run(spark, name, result, partition_cols=(), out=None) -> DataFrame:
    accepted, rejected = result
    stored, _ = ing.store(accepted, rejected, out or scratch_path(spark, name), partition_cols)
    return stored


def ingest_users(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Users with a present, unique uid and decoded limit; other rows quarantined."""
    return _run(spark, "ingest_users", ing.ingest_users(load_tables(spark, data_dir).users), out=out)


def ingest_loans(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validated loans with decoded amounts, stored by year and month."""
    return _run(spark, "ingest_loans", ing.ingest_loans(load_tables(spark, data_dir).loans), ("year", "month"), out)


def ingest_clicks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clicks with a user and time, stored by year and month."""
    return _run(spark, "ingest_clicks", ing.ingest_clicks(load_tables(spark, data_dir).clicks), ("year", "month"), out)


def ingest_orders(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Purchase lines with a user and day, decoded and with net payment."""
    return _run(spark, "ingest_orders", ing.ingest_orders(load_tables(spark, data_dir).orders), out=out)


def ingest_loan_sums(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Monthly loan totals with a unique uid and month 11, total decoded."""
    return _run(spark, "ingest_loan_sums", ing.ingest_loan_sums(load_tables(spark, data_dir).loan_sums), out=out)
