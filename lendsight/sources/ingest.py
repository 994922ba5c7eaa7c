"""Validated ingestion: typed scan, row checks, decoded amounts, quarantine.

Each ingester returns ``(accepted, rejected)``. Rejected rows are the input
rows unchanged plus a ``reason`` naming the first failed check, so accepted
and rejected rows together are exactly the input. Key checks count rows per
key with an aggregate and join the counts back, which stays balanced when
one key is very frequent.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.functions.scalar import decode_amount, decode_or_zero, net_payment
from lendsight.operators.transforms import split_by_checks

PLANS = (1, 3, 6, 12)


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows"))
    return df.join(counts, key, "left")


def ingest_users(users: DataFrame):
    """Users whose uid is present and unique, with the decoded limit."""
    tagged = _key_counts(users, "uid")
    acc, rej = split_by_checks(tagged, [("null_key", F.col("uid").isNull()),
                                        ("repeated_key", F.col("_key_rows") > 1)])
    acc = acc.select("uid", "age", "sex", "active_date", decode_amount("limit").alias("limit"))
    return acc, rej.select(*users.columns, "reason")


def ingest_loans(loans: DataFrame):
    """Loans with a user, a time, a known plan and a decodable amount; amounts decoded."""
    amount = decode_amount("loan_amount")
    acc, rej = split_by_checks(loans, [
        ("null_uid", F.col("uid").isNull()), ("null_time", F.col("loan_time").isNull()),
        ("null_plannum", F.col("plannum").isNull()), ("bad_plannum", ~F.col("plannum").isin(*PLANS)),
        ("bad_amount", amount.isNull())])
    acc = acc.select("uid", "loan_time", amount.alias("loan_amount"), "plannum",
                     F.month("loan_time").alias("month"), F.year("loan_time").alias("year"))
    return acc, rej


def ingest_clicks(clicks: DataFrame):
    """Clicks with a user and a time; repeats and late rows kept."""
    acc, rej = split_by_checks(clicks, [("null_uid", F.col("uid").isNull()),
                                        ("null_time", F.col("click_time").isNull())])
    acc = acc.select("uid", "click_time", "pid", "param", F.month("click_time").alias("month"),
                     F.year("click_time").alias("year"))
    return acc, rej


def ingest_orders(orders: DataFrame):
    """Purchase lines with a user and a day; price and discount decoded (0 when
    undecodable) and the net payment added."""
    acc, rej = split_by_checks(orders, [("null_uid", F.col("uid").isNull()),
                                        ("null_time", F.col("buy_time").isNull())])
    price, disc = decode_or_zero("price"), decode_or_zero("discount")
    acc = acc.select("uid", "buy_time", price.alias("price"), "qty", "cate_id", disc.alias("discount"),
                     net_payment(price, F.col("qty"), disc).alias("real_pay"))
    return acc, rej


def ingest_loan_sums(loan_sums: DataFrame, month: int = 11):
    """Monthly totals with a unique uid and the expected month; total decoded."""
    tagged = _key_counts(loan_sums, "uid")
    acc, rej = split_by_checks(tagged, [("null_key", F.col("uid").isNull()),
                                        ("repeated_key", F.col("_key_rows") > 1),
                                        ("bad_month", F.coalesce(F.col("month") != F.lit(month), F.lit(True)))])
    acc = acc.select("uid", "month", "loan_sum", decode_amount("loan_sum").alias("amount"))
    return acc, rej.select(*loan_sums.columns, "reason")


def store(accepted: DataFrame, rejected: DataFrame, out: str, partition_cols=()):
    """Write accepted rows to ``out/accepted`` and rejects to ``out/quarantine``
    and return both stored copies. ``out`` must be new: existing output is
    never replaced."""
    spark = accepted.sparkSession
    acc_path, rej_path = posixpath.join(out, "accepted"), posixpath.join(out, "quarantine")
    w = accepted.write.mode("errorifexists")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(acc_path)
    rejected.write.mode("errorifexists").parquet(rej_path)
    stored = spark.read.schema(accepted.schema).parquet(acc_path).select(*accepted.columns)
    return stored, spark.read.schema(rejected.schema).parquet(rej_path)
