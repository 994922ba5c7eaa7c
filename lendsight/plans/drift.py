"""Feature drift between two snapshots of the feature table.

Pass a stored table: three aggregates read it, each combined before its shuffle.
Features are numbered and turned into long rows ``(cutoff, i, raw)``, which the model
sees with nulls as 0, and per feature the report gives each snapshot's
null share, mean and deviation, and the population stability index (PSI)
over ten bins cut at the baseline snapshot's approximate deciles.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.snapshot import CUTOFF

PSI_FLOOR = 1e-4
# Spark sorts all rows of an approximate percentile with more than 128 groups in a task, so that aggregate takes several features per group.
PERCENTILE_GROUPS = 100


def _edges(rows: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Approximate quantiles of each feature, which cut its values into ``bins``: ``i`` (its place in ``features``) and ``edges``."""
    width = math.ceil(len(features) / PERCENTILE_GROUPS)
    values = [_value(F.col(f).cast("double")) for f in features]
    groups = F.posexplode(F.array(*[F.array(*values[i:i + width]) for i in range(0, len(values), width)])).alias("g", "v")
    probs = [i / bins for i in range(1, bins)]
    found = rows.select(groups).groupBy("g").agg(
        F.array(*[F.percentile_approx(F.get("v", F.lit(i)), probs, 10000) for i in range(width)]).alias("all"))
    return found.select("g", F.posexplode("all").alias("k", "edges")).select((F.col("g") * width + F.col("k")).alias("i"), "edges")


def _value(raw: Column) -> Column:
    return F.coalesce(F.when(~F.isnan(raw), raw), F.lit(0.0))


def feature_drift(table: DataFrame, features: Sequence[str], baseline, current, bins: int = 10) -> DataFrame:
    """Per feature: null shares, means, deviations and PSI of ``current`` against ``baseline``."""
    is_ref = F.col(CUTOFF) == F.lit(baseline)
    long = (table.where(F.col(CUTOFF).isin(baseline, current))
            .select(CUTOFF, F.posexplode(F.array(*[F.col(f).cast("double") for f in features])).alias("i", "raw"))
            .withColumn("value", _value(F.col("raw"))))
    passed = [F.coalesce((F.get("edges", F.lit(k)) < F.col("value")).cast("int"), F.lit(0)) for k in range(bins - 1)]
    binned = long.join(F.broadcast(_edges(table.where(is_ref), features, bins)), "i", "left").withColumn("bin", sum(passed, F.lit(0)))
    counts = binned.groupBy("i", "bin").agg(
        F.count_if(is_ref).alias("r"), F.count_if(~is_ref).alias("c"))
    totals = counts.groupBy("i").agg(F.sum("r").alias("rn"), F.sum("c").alias("cn"))
    shares = counts.join(totals, "i").select(
        "i", F.greatest(F.col("r") / F.col("rn"), F.lit(PSI_FLOOR)).alias("p"),
        F.greatest(F.col("c") / F.col("cn"), F.lit(PSI_FLOOR)).alias("q"))
    psi = shares.groupBy("i").agg(F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"))

    def side(cond, tag):
        return [F.avg(F.when(cond, F.col("raw").isNull().cast("double"))).alias(f"{tag}_null_share"),
                F.avg(F.when(cond, F.col("value"))).alias(f"{tag}_mean"),
                F.stddev_samp(F.when(cond, F.col("value"))).alias(f"{tag}_std")]

    moments = long.groupBy("i").agg(*side(is_ref, "train"), *side(~is_ref, "score"))
    name = F.get(F.array(*map(F.lit, features)), F.col("i")).alias("feature")
    return (moments.join(psi, "i", "left").select(name, *[c for c in moments.columns if c != "i"], "psi")
            .orderBy(F.col("psi").desc_nulls_last(), "feature"))
