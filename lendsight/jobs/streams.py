"""Streaming jobs over a data folder: each streams one raw table to its end
(``availableNow``) and returns the resulting table. Re-running a job on the
same ``out`` folder resumes from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendsight.session import scratch_path
from lendsight.sources.tables import stream_table, table_path
from lendsight.streaming import jobs as sj


def stream_ingest_loans(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validated, decoded loans appended from the loan stream; rejects quarantined."""
    out = out or scratch_path(spark, "stream_ingest_loans")
    sj.ingest_loans_stream(stream_table(spark, table_path(data_dir, "t_loan"), "t_loan"), out)
    return sj.read_ingested_loans(spark, out)


def stream_monthly_loan_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-user monthly loan counts and decoded totals from the loan stream."""
    out = out or scratch_path(spark, "stream_monthly_loan_totals")
    sj.use_rocksdb_state(spark)
    sj.monthly_loan_totals_stream(stream_table(spark, table_path(data_dir, "t_loan"), "t_loan"), out)
    return sj.read_totals(spark, out, sj.LOAN_TOTALS_SCHEMA)


def stream_click_month_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-user monthly click counts and distinct pages from the click stream."""
    out = out or scratch_path(spark, "stream_click_month_counts")
    sj.use_rocksdb_state(spark)
    sj.click_month_counts_stream(stream_table(spark, table_path(data_dir, "t_click"), "t_click"), out)
    return sj.read_totals(spark, out, sj.CLICK_COUNTS_SCHEMA)


def stream_order_spend_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-user monthly purchase lines and net payment from the purchase stream."""
    out = out or scratch_path(spark, "stream_order_spend_totals")
    sj.use_rocksdb_state(spark)
    sj.order_spend_totals_stream(stream_table(spark, table_path(data_dir, "t_order"), "t_order"), out)
    return sj.read_totals(spark, out, sj.ORDER_TOTALS_SCHEMA)
