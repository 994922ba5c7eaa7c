"""Drift report: a snapshot compared with an identical copy shows no drift; a shift shows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lendsight.plans import drift
from lendsight.plans.drift import feature_drift

A, B = dt.date(2016, 11, 1), dt.date(2016, 12, 1)


@pytest.fixture(scope="module")
def table(spark):
    # Made-up feature rows: x is stable, y shifts by 5 in the second snapshot, z has nulls.
    base = spark.range(400).select(F.col("id").alias("uid"), (F.col("id") % 17).cast("double").alias("x"),
                                   (F.col("id") % 13).cast("double").alias("y"),
                                   F.when(F.col("id") % 4 == 0, None).otherwise(F.col("id")).cast("double").alias("z"))
    first = base.withColumn("cutoff", F.lit(A))
    second = base.withColumn("cutoff", F.lit(B)).withColumn("y", F.col("y") + 5)
    return first.unionByName(second)


def test_identical_features_have_no_drift(spark, table):
    rows = {r["feature"]: r for r in feature_drift(table, ["x", "y", "z"], A, B).collect()}
    assert rows["x"]["psi"] == pytest.approx(0.0, abs=1e-12)
    assert rows["x"]["train_mean"] == pytest.approx(rows["x"]["score_mean"])
    assert rows["z"]["train_null_share"] == pytest.approx(0.25) and rows["z"]["score_null_share"] == pytest.approx(0.25)


def test_shifted_feature_drifts(spark, table):
    rows = {r["feature"]: r for r in feature_drift(table, ["x", "y"], A, B).collect()}
    assert rows["y"]["psi"] > 1.0 > rows["x"]["psi"]
    assert rows["y"]["score_mean"] - rows["y"]["train_mean"] == pytest.approx(5.0)


def test_more_features_than_percentile_groups(spark):
    # Made-up rows: feature k counts up to k + 1 and is twice as large in the second snapshot.
    names = [f"f{k}" for k in range(150)]
    rows = spark.range(300).select("id", *[(F.col("id") % (k + 2)).cast("double").alias(n) for k, n in enumerate(names)])
    both = rows.withColumn("cutoff", F.lit(A)).unionByName(rows.select("id", *[(F.col(n) * 2).alias(n) for n in names]).withColumn("cutoff", F.lit(B)))
    report = feature_drift(both, names, A, B)
    found = {r["feature"]: r for r in report.collect()}
    assert set(found) == set(names) and all(r["score_mean"] == pytest.approx(2 * r["train_mean"]) for r in found.values())
    # Each feature is cut at its own deciles: alone it gives the same.
    for n in ("f0", "f99", "f149"):
        assert found[n]["psi"] == pytest.approx(feature_drift(both, [n], A, B).first()["psi"])
    # An approximate percentile with over 128 groups would sort all rows.
    edges = drift._edges(both.where(F.col("cutoff") == A), names, 10)
    assert edges.where("edges IS NOT NULL").count() == 150 and math.ceil(150 / math.ceil(150 / drift.PERCENTILE_GROUPS)) <= 128
