"""Generic operators on small made-up rows, including nulls and unlisted values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendsight.functions.scalar import daypart_label, decode_amount, decode_or_zero, net_payment
from lendsight.operators import (
    attach_features, category_counts, category_shares, decayed_sums, one_hot, period_stats, period_totals,
)


@pytest.fixture(scope="module")
def events(spark):
    # Made-up events: key, time, code, value; one null key, one unlisted code, one null code.
    rows = [(1, dt.datetime(2016, 9, 3, 9), 1, 10), (1, dt.datetime(2016, 9, 20, 22), 2, 30),
            (1, dt.datetime(2016, 10, 2, 5), 9, 5), (2, dt.datetime(2016, 10, 5, 1), None, 7),
            (None, dt.datetime(2016, 10, 6, 1), 1, 100)]
    return spark.createDataFrame(rows, "k long, ts timestamp_ntz, code int, v long")


def test_category_counts_and_shares(events):
    counts = {r["k"]: r for r in category_counts(events, "k", "code", [1, 2]).collect()}
    assert set(counts) == {1, 2}
    assert (counts[1]["code_1"], counts[1]["code_2"], counts[2]["code_1"]) == (1, 1, 0)
    shares = {r["k"]: r for r in category_shares(events, "k", "code", [1, 2], smoothing=1).collect()}
    assert shares[1]["code_1"] == pytest.approx(1 / 4) and shares[2]["code_2"] == 0


def test_period_totals_and_stats(events):
    totals = {(r["k"], r["month"]): (r["events"], r["v"]) for r in period_totals(events, "k", "ts", ["v"]).collect()}
    assert totals[(1, dt.date(2016, 9, 1))] == (2, 40) and totals[(1, dt.date(2016, 10, 1))] == (1, 5)
    monthly = events.where(F.col("k").isNotNull()).withColumn("m", F.trunc(F.col("ts").cast("date"), "month"))
    st = {r["k"]: r for r in period_stats(monthly, "k", "m", "v", "p_").collect()}
    assert (st[1]["p_min"], st[1]["p_max"], st[1]["p_count"], st[1]["p_sum"]) == (5, 40, 2, 45)
    assert st[1]["p_median"] == pytest.approx(22.5) and st[2]["p_std"] == 0


def test_decayed_sums(events):
    out = events.groupBy("k").agg(*decayed_sums(F.lit(0.5), F.col("v"))).where("k = 1").first()
    assert out["weight"] == pytest.approx(1.5) and out["weighted"] == pytest.approx(22.5)


def test_one_hot_gives_zero_for_null_and_unlisted(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (5,)], "sex int")
    rows = df.select(*one_hot("sex", [1, 2])).collect()
    assert [tuple(r) for r in rows] == [(1, 0), (0, 1), (0, 0), (0, 0)]


def test_attach_features_rejects_duplicate_columns(spark):
    spine = spark.createDataFrame([(1,)], "uid long")
    a = spark.createDataFrame([(1, 2.0)], "uid long, x double")
    with pytest.raises(ValueError):
        attach_features(spine, [a, a], "uid")


def test_decoding_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,), (float("nan"),), (27.5,), (480.0,)], "x double")
    got = [tuple(r) for r in df.select(decode_amount("x"), decode_or_zero("x")).collect()]
    assert got == [(0, 0), (4, 4), (None, 0), (None, 0), (None, 0), (None, 0)]
    pay = spark.createDataFrame([(124, 2, 24), (0, 1, 4)], "p long, q int, d long").select(
        net_payment("p", "q", "d").alias("pay"))
    assert [r["pay"] for r in pay.collect()] == [224, 0]


def test_daypart_labels(spark):
    hours = spark.createDataFrame([(dt.datetime(2016, 9, 1, h),) for h in (0, 4, 8, 12, 16, 20, 23)], "t timestamp_ntz")
    labels = [r[0] for r in hours.select(daypart_label("t", "loan")).collect()]
    assert labels == ["loan_hour_06", "loan_hour_05", "loan_hour_01", "loan_hour_02", "loan_hour_03",
                      "loan_hour_04", "loan_hour_04"]
