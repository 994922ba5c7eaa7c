"""Global ranks, exact quantiles, sorted curves and top-k without single-task windows.

``Window.orderBy`` without a partition sends every row to one task. Instead:

1. count rows per distinct value (a value held by a third of all rows becomes
   one row with a count);
2. cut the distinct values into buckets at approximate quantiles, so that
   equal values always share a bucket and buckets hold similar numbers of
   distinct values;
3. total the counts per bucket (a table of at most ``buckets`` rows per
   group) and turn them into rank offsets;
4. rank within each bucket with a window partitioned by bucket, and add the
   offset.

Every distinct value then knows its exact rank range ``[first, last]``.
Exact quantiles read the values at the needed ranks; sorted curves expand the
ranges back into one row per rank in bounded chunks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
# Ranks are produced in chunks of this many rows, so a value repeated on a
# third of a huge table is expanded by many tasks, not one.
RANK_CHUNK = 100_000

_G = "_grp"


def _groups(df: DataFrame, group_cols: Sequence[str]):
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_G, F.lit(0)), [_G]


def rank_ranges(df: DataFrame, value: str, group_cols: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct non-null values per group with ``cnt`` and their 1-based rank
    range ``first``..``last`` in ascending order, plus the group size ``n``.

    Groups are few (whole columns or tables): the bucket bounds (one row per
    group) and bucket offsets (at most ``buckets`` rows per group) are
    broadcast, so no join ever gathers one group's values into one task.
    """
    df, g = _groups(df.where(F.col(value).isNotNull()), group_cols)
    vc = df.groupBy(*g, value).agg(F.count(F.lit(1)).alias("cnt"))
    probs = [i / buckets for i in range(1, buckets)]
    if probs:
        bounds = vc.groupBy(*g).agg(F.percentile_approx(value, probs, 10000).alias("_bounds"))
        vcb = (vc.join(F.broadcast(bounds), g)
               .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(value))))
               .drop("_bounds"))
    else:
        vcb = vc.withColumn("_bucket", F.lit(0))
    per_bucket = vcb.groupBy(*g, "_bucket").agg(F.sum("cnt").alias("_bcnt"))
    w_off = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (per_bucket
               .withColumn("_off", F.sum("_bcnt").over(w_off) - F.col("_bcnt"))
               .withColumn("n", F.sum("_bcnt").over(Window.partitionBy(*g)))
               .drop("_bcnt"))
    w_in = Window.partitionBy(*g, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (vcb.join(F.broadcast(offsets), [*g, "_bucket"])
              .withColumn("_cum", F.sum("cnt").over(w_in))
              .select(*g, value, "cnt", (F.col("_off") + F.col("_cum") - F.col("cnt") + 1).alias("first"),
                      (F.col("_off") + F.col("_cum")).alias("last"), "n"))
    return ranked if group_cols else ranked.drop(_G)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group_cols: Sequence[str] = (),
                    names: Sequence[str] | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics
    (position ``p * (n - 1)`` counted from 0), one column per probability."""
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    r = rank_ranges(df, value, group_cols, buckets)
    r, g = _groups(r, group_cols)
    aggs = []
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo = F.floor(pos) + 1
        hi = F.ceil(pos) + 1
        aggs += [F.max(F.when((F.col("first") <= lo) & (lo <= F.col("last")), F.col(value))).alias(f"_{name}_lo"),
                 F.max(F.when((F.col("first") <= hi) & (hi <= F.col("last")), F.col(value))).alias(f"_{name}_hi"),
                 F.max(pos - F.floor(pos)).alias(f"_{name}_f")]
    picked = r.groupBy(*g).agg(*aggs)
    out = picked.select(*g, *[
        F.when(F.col(f"_{n}_lo") == F.col(f"_{n}_hi"), F.col(f"_{n}_lo").cast("double"))
         .otherwise(F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_f")).alias(n)
        for n in names])
    return out if group_cols else out.drop(_G)


def sorted_values(df: DataFrame, value: str, group_cols: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                  chunk: int = RANK_CHUNK) -> DataFrame:
    """One row per non-null input value with its ascending rank 1..n (``rank``,
    ``value``, ``n``). Equal values take consecutive ranks."""
    r = rank_ranges(df, value, group_cols, buckets)
    g = list(group_cols)
    pieces = (r.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("cnt") - 1) / chunk))))
              .repartition(*g, value, "_chunk"))
    start = F.col("first") + F.col("_chunk") * chunk
    stop = F.least(start + (chunk - 1), F.col("last"))
    return pieces.select(*g, F.explode(F.sequence(start, stop)).alias("rank"), F.col(value), "n")


def thin_ranks(sorted_rows: DataFrame, points: int) -> DataFrame:
    """Keep about ``points`` evenly spaced ranks (always the first and last) of
    :func:`sorted_values` output, for plotting very long curves."""
    step = F.greatest(F.lit(1.0), (F.col("n") - 1) / F.lit(max(points - 1, 1)))
    k = F.round((F.col("rank") - 1) / step)
    keep = (F.abs(F.col("rank") - 1 - F.round(k * step)) < 0.5) | (F.col("rank") == F.col("n"))
    return sorted_rows.where(keep)


def top_entities(df: DataFrame, key: str, k: int = 5, count_name: str = "count") -> DataFrame:
    """The ``k`` entities with the most rows, ties broken by the smaller key.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so no full sort takes place.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(count_name).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("rank"), key, count_name)


def value_counts(df: DataFrame, col, name: str | None = None, count_name: str = "count") -> DataFrame:
    """Rows per distinct non-null value of a column or expression."""
    c = F.col(col) if isinstance(col, str) else col
    alias = name or (col if isinstance(col, str) else "value")
    return (df.select(c.alias(alias)).where(F.col(alias).isNotNull())
            .groupBy(alias).agg(F.count(F.lit(1)).alias(count_name)))
