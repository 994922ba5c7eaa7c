"""Properties: no leakage past the cutoff, partitioning independence, ingestion
completeness, folds, quantiles and the approximate reports' error bounds."""

import datetime as dt
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from lendsight import Snapshot
from lendsight.functions.scalar import normal_quantile
from lendsight.jobs import profiling as jp
from lendsight.operators import distribution as dist
from lendsight.operators.ranking import exact_quantiles, sorted_values
from lendsight.plans import features as ft
from lendsight.sources import ingest as ing
from lendsight.sources.tables import load_tables
from conftest import GOLDEN, FrameTables


def _sorted_rows(df):
    def clean(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    rows = [tuple(clean(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is not None, str(type(v)), v) for v in t))


def test_events_at_or_after_cutoff_change_nothing(spark):
    later = dict(GOLDEN)
    # Made-up events exactly at and after the cutoff, and a year earlier in the same months.
    later["t_loan"] = GOLDEN["t_loan"] + [
        (1, dt.datetime(2016, 11, 1, 0, 0, 0), 7.0, 3), (2, dt.datetime(2016, 11, 20), 6.0, 1),
        (1, dt.datetime(2015, 9, 10, 12, 0, 0), 6.0, 3)]
    later["t_click"] = GOLDEN["t_click"] + [(1, dt.datetime(2016, 11, 1), 3, 3), (3, dt.datetime(2015, 10, 1), 1, 1)]
    later["t_order"] = GOLDEN["t_order"] + [(2, dt.date(2016, 11, 1), 4.0, 2, 1, 0.0)]
    base = ft.training_table(FrameTables(spark, GOLDEN))
    more = ft.training_table(FrameTables(spark, later))
    assert _sorted_rows(base) == _sorted_rows(more)


def test_history_start_is_included(spark):
    rows = dict(GOLDEN)
    # Made-up loans at the first instant of the history and just before it.
    rows["t_loan"] = [(9, dt.datetime(2016, 8, 1, 0, 0, 0), 2.0, 1), (9, dt.datetime(2016, 7, 31, 23, 59, 59), 2.0, 1)]
    got = ft.loan_features(FrameTables(spark, rows).loans, FrameTables(spark, rows).users, Snapshot("2016-11-01"))
    assert [r["plannum_sum"] for r in got.collect()] == [1]


def test_history_crosses_new_year(spark):
    # Made-up loans on both sides of New Year.
    rows = {"t_loan": [(5, dt.datetime(2016, 11, 15), 3.0, 1), (5, dt.datetime(2017, 1, 20), 3.0, 1)]}
    t = FrameTables(spark, rows)
    r = ft.loan_features(t.loans, t.users, Snapshot("2017-02-01")).collect()[0]
    assert (r["loan_continue_m1m2"], r["loan_continue_m1m3"], r["loan_continue_m2m3"]) == (0, 1, 0)
    assert r["active_months"] == 2


def test_results_do_not_depend_on_partitioning(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))

    class Shuffled:
        def __init__(self, n):
            self.n = n

        def __getattr__(self, name):
            df = getattr(t, name)
            return df.repartition(self.n, F.rand(7))

    a = _sorted_rows(ft.click_features(t.clicks, Snapshot("2016-11-01")))
    b = _sorted_rows(ft.click_features(Shuffled(13).clicks, Snapshot("2016-11-01")))
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            # Floating sums may differ in the last bits with another summation order.
            assert x == pytest.approx(y, rel=1e-12) if isinstance(x, float) else x == y


def test_unsmoothed_shares_sum_to_one(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    f = ft.loan_features(t.loans, t.users, Snapshot("2016-11-01"))
    total = sum(F.col(f"loan_hour_0{d}") for d in range(1, 7))
    assert f.where(F.abs(total - 1) > 1e-9).count() == 0


def test_ingestion_keeps_every_row_once(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    for fn, df in [(ing.ingest_users, t.users), (ing.ingest_loans, t.loans), (ing.ingest_clicks, t.clicks),
                   (ing.ingest_orders, t.orders), (ing.ingest_loan_sums, t.loan_sums)]:
        acc, rej = fn(df)
        assert acc.count() + rej.count() == df.count()


def test_ingestion_reasons_follow_check_order(spark):
    # Made-up loan rows, one per failed check, plus one valid row.
    rows = [(None, None, 1.0, 1), (1, None, 1.0, None), (1, dt.datetime(2016, 9, 1), 1.0, None),
            (1, dt.datetime(2016, 9, 1), 1.0, 2), (1, dt.datetime(2016, 9, 1), float("nan"), 3),
            (1, dt.datetime(2016, 9, 1), 500.0, 3), (1, dt.datetime(2016, 9, 1), 2.0, 12)]
    acc, rej = ing.ingest_loans(FrameTables(spark, {"t_loan": rows}).loans)
    reasons = [r["reason"] for r in rej.orderBy(F.col("plannum").asc_nulls_first(), "loan_amount").collect()]
    assert sorted(reasons) == sorted(["null_uid", "null_time", "null_plannum", "bad_plannum", "bad_amount", "bad_amount"])
    assert [r["loan_amount"] for r in acc.collect()] == [24]


def test_normal_quantile_matches_python(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999999]
    got = spark.createDataFrame([(p,) for p in ps], "p double").select("p", normal_quantile("p").alias("q")).collect()
    for r in got:
        assert r["q"] == pytest.approx(statistics.NormalDist().inv_cdf(r["p"]), rel=1e-12, abs=1e-12)


def test_normal_qq_matches_brute_force(spark, data_root):
    sums = load_tables(spark, os.path.join(data_root, "sf0.01")).loan_sums
    got = dist.normal_qq(sums, "loan_sum").orderBy("rank").collect()
    vals = sorted(r["loan_sum"] for r in sums.collect() if r["loan_sum"] is not None and math.isfinite(r["loan_sum"]))
    n = len(vals)
    last = 0.5 ** (1 / n)
    m = [1 - last] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [last]
    q = [statistics.NormalDist().inv_cdf(x) for x in m]
    slope, intercept = statistics.linear_regression(q, vals)
    r = statistics.correlation(q, vals)
    assert [row["rank"] for row in got] == list(range(1, n + 1))
    for row, v, qq in zip(got, vals, q):
        assert row["value"] == v and row["quantile"] == pytest.approx(qq, rel=1e-9)
        assert row["slope"] == pytest.approx(slope, rel=1e-9) and row["intercept"] == pytest.approx(intercept, rel=1e-9)
        assert row["r"] == pytest.approx(r, rel=1e-9)


def test_ranks_with_a_hot_value(spark):
    # Made-up values: one held by most rows, plus odd rows (nulls, ties, negatives).
    rows = [(0.0,)] * 5000 + [(float(i % 37) - 5,) for i in range(3000)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "v double")
    got = sorted_values(df, "v", buckets=8, chunk=700).orderBy("rank").collect()
    vals = sorted(r[0] for r in rows if r[0] is not None)
    assert [r["rank"] for r in got] == list(range(1, len(vals) + 1))
    assert [r["v"] for r in got] == vals
    q = exact_quantiles(df, "v", [0, 0.25, 0.5, 0.9, 1.0], buckets=8).first()
    for name, p in zip(q.asDict(), [0, 0.25, 0.5, 0.9, 1.0]):
        pos = p * (len(vals) - 1)
        lo, hi = vals[math.floor(pos)], vals[math.ceil(pos)]
        assert q[name] == pytest.approx(lo + (hi - lo) * (pos - math.floor(pos)))


def test_approx_click_quantiles_within_one_percent_of_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    per = sorted(r["clicks"] for r in jp.clicks_per_user(spark, d).collect())
    n = len(per)
    for r in jp.approx_clicks_per_user_quantiles(spark, d).collect():
        ranks = [i for i, v in enumerate(per, start=1) if v == r["clicks"]]
        assert ranks and min(abs(k - r["p"] * n) for k in ranks) <= 0.01 * n + 1


def test_approx_monthly_users_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    exact = {(r["table_name"], r["month"]): r["users"] for r in jp.monthly_active_users(spark, d).collect()}
    approx = {(r["table_name"], r["month"]): r["users"] for r in jp.approx_monthly_active_users(spark, d).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        if v < 100:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v


def test_approx_profile_quartiles_are_column_values_near_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    t = load_tables(spark, d)
    approx = {(r["table_name"], r["column_name"]): r for r in jp.approx_profile_columns(spark, d).collect()}
    vals = sorted(r[0] for r in t.loans.select("loan_amount").collect() if r[0] is not None and not math.isnan(r[0]))
    row = approx[("t_loan", "loan_amount")]
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        ranks = [i for i, v in enumerate(vals, start=1) if v == row[name]]
        assert ranks and min(abs(k - p * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


@pytest.mark.parametrize("block", ["loan", "window", "click", "order"])
def test_many_cutoffs_equal_one_at_a_time(spark, data_root, block):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    make = {
        "loan": lambda s: ft.loan_features(t.loans, t.users, s),
        "window": lambda s: ft.loan_window_features(t.loans, s),
        "click": lambda s: ft.click_features(t.clicks, s),
        "order": lambda s: ft.order_features(t.orders, s),
    }[block]
    cuts = [Snapshot("2016-10-01"), Snapshot("2016-11-01"), Snapshot("2016-12-01")]
    together = make(cuts)
    for c in cuts:
        a = _sorted_rows(together.where(F.col("cutoff") == F.lit(c.cutoff)))
        b = _sorted_rows(make(c))
        assert len(a) == len(b) > 0
        for ra, rb in zip(a, b):
            for x, y in zip(ra, rb):
                assert x == pytest.approx(y, rel=1e-12) if isinstance(x, float) else x == y
