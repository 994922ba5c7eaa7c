"""Streaming ingestion and running monthly totals.

Sources are the raw tables read as file streams with their declared
schemas; progress and aggregation state live in the query checkpoint, so a
stopped query resumes where it left off. Running totals have no watermark:
a late row, however old, updates its month instead of being dropped. Their
state holds one entry per ``(uid, month)`` -- the size of the result table
itself -- and uses the RocksDB state store so it can exceed executor memory.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendsight.functions.scalar import decode_amount, decode_or_zero, month_start, net_payment
from lendsight.sources import ingest as ing
from lendsight.sources.schemas import LOAN_SCHEMA
from lendsight.streaming.sinks import BatchSink, read_batches, read_upserts

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ACCEPTED_LOAN_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("loan_time", T.TimestampNTZType()),
    T.StructField("loan_amount", T.LongType()), T.StructField("plannum", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("year", T.IntegerType())])
QUARANTINE_LOAN_SCHEMA = T.StructType(list(LOAN_SCHEMA.fields) + [T.StructField("reason", T.StringType())])
LOAN_TOTALS_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("month", T.DateType()),
    T.StructField("loans", T.LongType()), T.StructField("loan_amount", T.LongType())])
CLICK_COUNTS_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("month", T.DateType()),
    T.StructField("clicks", T.LongType()), T.StructField("pages", T.LongType())])
ORDER_TOTALS_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("month", T.DateType()),
    T.StructField("lines", T.LongType()), T.StructField("real_pay", T.LongType())])
KEYS = ["uid", "month"]


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def ingest_loans_stream(source: DataFrame, out: str, available_now: bool = True):
    """Validate and decode streamed loans into ``out/accepted``; rejects go to ``out/quarantine``."""
    def accepted(b):
        return ing.ingest_loans(b)[0]

    def rejected(b):
        return ing.ingest_loans(b)[1]

    sink = BatchSink({posixpath.join(out, "accepted"): accepted, posixpath.join(out, "quarantine"): rejected})
    return _run(source.writeStream.foreachBatch(sink), posixpath.join(out, "checkpoint"), available_now)


def read_ingested_loans(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, posixpath.join(out, "accepted"), ACCEPTED_LOAN_SCHEMA)


def read_quarantined_loans(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, posixpath.join(out, "quarantine"), QUARANTINE_LOAN_SCHEMA)


def _upsert(agg: DataFrame, out: str, available_now: bool):
    sink = BatchSink({posixpath.join(out, "table"): lambda b: b})
    return _run(agg.writeStream.outputMode("update").foreachBatch(sink), posixpath.join(out, "checkpoint"),
                available_now)


def monthly_loan_totals_stream(source: DataFrame, out: str, available_now: bool = True):
    """Running loans and decoded amount per ``(uid, month)``."""
    rows = (source.select("uid", month_start("loan_time").alias("month"), decode_amount("loan_amount").alias("a"),
                          "loan_time")
            .where(F.col("uid").isNotNull() & F.col("loan_time").isNotNull() & F.col("a").isNotNull()))
    agg = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("loans"), F.sum("a").alias("loan_amount"))
    return _upsert(agg, out, available_now)


def click_month_counts_stream(source: DataFrame, out: str, available_now: bool = True):
    """Running clicks and distinct page codes per ``(uid, month)``.

    The page set per key is bounded by the number of page codes.
    """
    rows = source.where(F.col("uid").isNotNull() & F.col("click_time").isNotNull()).select(
        "uid", month_start("click_time").alias("month"), "pid")
    agg = (rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("clicks"), F.collect_set("pid").alias("_pids"))
           .select(*KEYS, "clicks", F.size("_pids").cast("long").alias("pages")))
    return _upsert(agg, out, available_now)


def order_spend_totals_stream(source: DataFrame, out: str, available_now: bool = True):
    """Running purchase lines and net payment per ``(uid, month)``."""
    price, disc = decode_or_zero("price"), decode_or_zero("discount")
    rows = source.where(F.col("uid").isNotNull() & F.col("buy_time").isNotNull()).select(
        "uid", month_start("buy_time").alias("month"), net_payment(price, F.col("qty"), disc).alias("pay"))
    agg = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("lines"), F.sum("pay").alias("real_pay"))
    return _upsert(agg, out, available_now)


def read_totals(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    return read_upserts(spark, posixpath.join(out, "table"), schema, KEYS)
