"""Distribution summaries: histograms, kernel densities and normal probability plots.

Whole-column statistics (minimum, maximum, deviation) are single-row
aggregates attached to rows as scalar subqueries, which Spark evaluates once
and shares; no row is ever paired with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.scalar import gaussian_kernel, normal_quantile
from lendsight.operators.ranking import sorted_values


def with_scalars(df: DataFrame, one_row: DataFrame, name: str = "_st") -> DataFrame:
    """Attach the single row of an aggregate to every row as one struct column.

    The aggregate becomes one scalar subquery, computed once per query.
    """
    return df.withColumn(name, one_row.select(F.struct(*one_row.columns)).scalar())


def finite(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max: ``bin`` 1..bins, ``lo``, ``hi``, ``count``.

    Bin b holds ``lo <= v < hi``, the last also ``v = max``. When all values
    are equal the range is widened by 0.5 on both sides. Empty bins are
    kept; no values gives no rows.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"), F.count(F.lit(1)).alias("n"))
    stats = stats.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo0"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi0"), "n")
    st = with_scalars(vals, stats)
    vals = st
    lo0, hi0, n = F.col("_st.lo0"), F.col("_st.hi0"), F.col("_st.n")
    w = (hi0 - lo0) / bins

    def lo_of(b):
        return lo0 + (b - 1) * w

    raw = F.least(F.greatest(F.floor((F.col("v") - lo0) / w) + 1, F.lit(1)), F.lit(bins))
    fixed = (F.when((raw > 1) & (F.col("v") < lo_of(raw)), raw - 1)
             .when((raw < bins) & (F.col("v") >= lo_of(raw + 1)), raw + 1).otherwise(raw))
    counts = vals.select(fixed.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = with_scalars(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), stats)
    b = F.col("bin")
    return (spine.join(F.broadcast(counts), "bin", "left")
            .where(n > 0)
            .select("bin", lo_of(b).alias("lo"), F.when(b == bins, hi0).otherwise(lo_of(b + 1)).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count")))


def kernel_density(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max, with
    Scott's bandwidth ``s * n^(-1/5)``: ``point``, ``x``, ``density``.

    One pass: every grid point is its own sum in a single aggregate, combined
    map-side. Fewer than two values or zero deviation gives no rows.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(finite("v"))
    stats = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"), F.count(F.lit(1)).alias("n"),
                     F.stddev_samp("v").alias("s"))
    stats = stats.select("mn", "n", "s", ((F.col("mx") - F.col("mn")) / (points - 1)).alias("step"),
                         F.when(F.col("s") > 0, F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))
    mn, n, s, step, h = (F.col(f"_st.{c}") for c in ("mn", "n", "s", "step", "h"))
    rows = with_scalars(vals, stats).select(((mn - F.col("v")) / h).alias("u0"), (step / h).alias("du"))
    dens = rows.agg(*[F.sum(gaussian_kernel(F.col("u0") + F.col("du") * i)).alias(f"d{i}") for i in range(points)])
    longf = dens.select(F.explode(F.array(*[F.struct(F.lit(i).alias("point"), F.col(f"d{i}").alias("k"))
                                            for i in range(points)])).alias("e")).select("e.*")
    return (with_scalars(longf, stats).where((n >= 2) & (s > 0))
            .select("point", (mn + F.col("point") * step).alias("x"), (F.col("k") / (n * h)).alias("density")))


def normal_qq(df: DataFrame, col: str) -> DataFrame:
    """Sorted finite values against standard normal quantiles at Filliben's
    plotting positions, with the least-squares line of value on quantile and
    the correlation: ``rank``, ``value``, ``quantile``, ``slope``, ``intercept``, ``r``
    (null when all values are equal)."""
    vals = df.select(F.col(col).cast("double").alias("value")).where(finite("value"))
    ranked = sorted_values(vals, "value")
    n = F.col("n").cast("double")
    i = F.col("rank").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = (F.when(F.col("rank") == F.col("n"), last).when(F.col("rank") == 1, F.lit(1.0) - last)
         .otherwise((i - 0.3175) / (n + 0.365)))
    pts = ranked.select("rank", "value", "n", normal_quantile(m).alias("quantile")).where(F.col("n") >= 2)
    fit = pts.agg(F.regr_slope("value", "quantile").alias("slope"),
                  F.regr_intercept("value", "quantile").alias("intercept"),
                  F.try_divide(F.covar_pop("value", "quantile"), F.stddev_pop("value") * F.stddev_pop("quantile")).alias("r"))
    return with_scalars(pts, fit).select("rank", "value", "quantile", *[F.col(f"_st.{c}").alias(c)
                                                                        for c in ("slope", "intercept", "r")])
