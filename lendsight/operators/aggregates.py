"""Keyed aggregates over event logs.

The functions here return aggregate *expressions* as well as DataFrames, so a
feature block can put many of them into one ``agg`` (one scan, one shuffle).
Aggregates are computed with Spark's partial/final hash aggregation: a hot
entity is combined map-side in every task before the shuffle, so one user with
a third of all rows still sends one row per task across the network.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.functions.scalar import array_stats, month_start


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (0 when none)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def category_count_exprs(col, values: Sequence, prefix: str) -> list[Column]:
    """One count column per listed category value, ``{prefix}{value}``."""
    c = _c(col)
    return [count_where(c == F.lit(v)).alias(f"{prefix}{v}") for v in values]


def category_counts(df: DataFrame, key, col: str, values: Sequence, prefix: str | None = None) -> DataFrame:
    """Events per entity and category as columns, 0 when absent."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.where(F.col(keys[0]).isNotNull())
            .groupBy(*keys).agg(*category_count_exprs(col, values, prefix or f"{col}_")))


def category_shares(df: DataFrame, key, col: str, values: Sequence, smoothing: float = 0.0,
                    prefix: str | None = None) -> DataFrame:
    """``count / (events + smoothing)`` per listed category value.

    A value outside the list still counts in the total, so with smoothing or
    unlisted values the shares sum to less than 1.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pre = prefix or f"{col}_"
    counts = (df.where(F.col(keys[0]).isNotNull())
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *category_count_exprs(col, values, pre)))
    return counts.select(*keys, *[(F.col(f"{pre}{v}") / (F.col("_n") + F.lit(float(smoothing)))).alias(f"{pre}{v}")
                                  for v in values])


def period_totals(df: DataFrame, key, ts: str, values: Sequence[str]) -> DataFrame:
    """Sums of ``values`` and the event count per entity and calendar month."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.where(F.col(keys[0]).isNotNull() & F.col(ts).isNotNull())
            .groupBy(*keys, month_start(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("events"), *[F.sum(v).alias(v) for v in values]))


def period_stats(df: DataFrame, key, period: str, value: str, prefix: str) -> DataFrame:
    """Min, max, mean, median, sample deviation, count and sum of per-period totals.

    Only periods with at least one event count (idle periods are not zeros).
    The per-period totals are computed first, so the second aggregate sees one
    row per active period; the exact median therefore buffers at most one value
    per period of the entity.
    """
    keys = [key] if isinstance(key, str) else list(key)
    per = df.groupBy(*keys, period).agg(F.sum(value).alias("_t"))
    return per.groupBy(*keys).agg(
        F.min("_t").alias(f"{prefix}min"), F.max("_t").alias(f"{prefix}max"),
        F.avg("_t").alias(f"{prefix}mean"), F.median("_t").alias(f"{prefix}median"),
        F.coalesce(F.stddev_samp("_t"), F.lit(0.0)).alias(f"{prefix}std"),
        F.count(F.lit(1)).alias(f"{prefix}count"), F.sum("_t").alias(f"{prefix}sum"))


def slot_totals(value: Column, slot: Column, months: int) -> Column:
    """Array of one total per history month; an idle month is null."""
    return F.array(*[F.sum(F.when(slot == F.lit(i), value)) for i in range(1, months + 1)])


def slot_stats(arr: Column) -> Column:
    """Statistics over the active months of a per-month total array."""
    return array_stats(arr)


def decayed_sums(weight: Column, value: Column, names=("weight", "weighted")) -> list[Column]:
    """``sum(weight)`` and ``sum(weight * value)``."""
    return [F.sum(weight).alias(names[0]), F.sum(weight * value).alias(names[1])]


def cadence(week_min: Column, week_max: Column, n: Column, horizon: int = 13, as_written: bool = False) -> Column:
    """Mean gap in weeks between events: ``(max - min) / (n - 1)``, or
    ``horizon - week`` for a single event or week.

    ``as_written=True`` gives the older click formula ``(max - min) / n - 1``,
    kept for comparing with features computed that way.
    """
    gap = ((week_max - week_min) / n - F.lit(1)) if as_written else ((week_max - week_min) / (n - F.lit(1)))
    return F.when(n >= 2, gap).otherwise((F.lit(horizon) - week_min).cast("double"))


def period_pivot(df: DataFrame, key, period: str, value: str, periods: Sequence, prefix: str) -> DataFrame:
    """One total column per listed period, ``{prefix}{i}`` for the i-th period
    (1-based); idle periods are 0."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col(period) == F.lit(p), F.col(value))), F.lit(0)).alias(f"{prefix}{i}")
        for i, p in enumerate(periods, start=1)])


def first_last_event(df: DataFrame, key, week: str = "week") -> DataFrame:
    """Age in weeks of each entity's newest (``last_week``) and oldest
    (``first_week``) event; ties do not matter, only the ages are kept."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.min(week).alias("last_week"), F.max(week).alias("first_week"))
