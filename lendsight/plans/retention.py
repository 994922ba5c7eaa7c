"""Who comes back: users active in one month and again in a later one, from stored monthly summaries.

The summary of a month is a theta sketch of its users. Sketches can be united and intersected,
so new days are summed up alone and appended, and no old log is read again. Adding the same
rows twice changes nothing, which makes a repeated or restarted load harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.scalar import month_start

#: Sketches hold up to 2 ** 16 users exactly. Beyond that, estimates are off by 0.4% of the users of both months as a rule.
SKETCH_BITS = 16


def month_sketches(events: DataFrame, ts: str, key: str = "uid") -> DataFrame:
    """``month`` and ``users``, a sketch of the distinct keys with an event in that month."""
    rows = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    return rows.groupBy(month_start(ts).alias("month")).agg(F.theta_sketch_agg(key, SKETCH_BITS).alias("users"))


def add_activity(events: DataFrame, table_name: str, ts: str, path: str, key: str = "uid") -> None:
    """Append the activity of new rows of a log to the summaries in ``path``."""
    sketches = month_sketches(events, ts, key).withColumn("table_name", F.lit(table_name))
    sketches.coalesce(1).write.mode("append").partitionBy("table_name").parquet(path)


def retention(spark: SparkSession, path: str) -> DataFrame:
    """Per log and pair of months with activity: users of the first, how many return in the later one, and their share.

    Reads the summaries in ``path`` only: one short row for each log, month and load.
    """
    stored = spark.read.schema("month date, users binary, table_name string").parquet(path)
    months = stored.groupBy("table_name", "month").agg(F.theta_union_agg("users", SKETCH_BITS).alias("users"))
    later = months.select("table_name", F.col("month").alias("later_month"), F.col("users").alias("later_users"))
    pairs = months.join(later, "table_name").where("month < later_month")
    both = F.theta_sketch_estimate(F.theta_intersection("users", "later_users"))
    return (pairs.select("table_name", "month", "later_month", F.theta_sketch_estimate("users").alias("users"), both.alias("returning"))
            .withColumn("retention", F.col("returning") / F.col("users")))
