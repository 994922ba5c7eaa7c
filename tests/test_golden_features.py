"""Feature blocks on a four-user fixture with hand-worked expected values."""

import pytest

from lendsight import Snapshot
from lendsight.plans import features as ft

SNAP = Snapshot("2016-11-01")


def by_uid(df):
    return {r["uid"]: r.asDict() for r in df.collect()}


def close(row, expected):
    for k, v in expected.items():
        assert row[k] == pytest.approx(v, rel=1e-6, abs=1e-6), k


def test_user_features(golden):
    rows = by_uid(ft.user_features(golden.users, SNAP))
    close(rows[1], {"limit": 3124, "day": 291, "week": 42, "sex_1": 1, "sex_2": 0})
    close(rows[2], {"limit": 624, "day": 96, "week": 14, "sex_1": 0, "sex_2": 1})
    assert len(rows) == 4


def test_loan_features(golden):
    rows = by_uid(ft.loan_features(golden.loans, golden.users, SNAP))
    assert set(rows) == {1, 2}
    close(rows[1], {
        "loan_amount": 19496, "plannum": 17, "plannum_sum": 4,
        "distanceTimeWeight": 2.201923, "loan_weight": 16186.5, "repay": 2467.333333,
        "active_months": 3, "loan_continue_m1m2": 1, "loan_continue_m1m3": 1,
        "loan_continue_m2m3": 1, "loan_continue_all": 1,
        "per_month_plannum": 5.666667, "per_month_amount": 6498.666667,
        "month_min": 624, "month_mean": 6498.666667, "month_max": 15748,
        "month_std": 8107.103387, "month_median": 3124,
        "loan_hour_01": 0.25, "loan_hour_02": 0.25, "loan_hour_03": 0, "loan_hour_04": 0.25,
        "loan_hour_05": 0, "loan_hour_06": 0.25,
        "diff_week": 0, "per_loan_time_interval": 4, "exceed_per_interval": -4,
        "new_limit": 15624, "loan_exceed_m1": -2500, "loan_exceed_m2": 0, "loan_exceed_m3": 12624,
        "active_loan_distance": 30,
        "plannum_01": 0.5, "plannum_03": 0.25, "plannum_06": 0, "plannum_12": 0.25,
    })
    close(rows[2], {
        "loan_amount": 624, "plannum": 6, "plannum_sum": 1,
        "distanceTimeWeight": 0.090909, "loan_weight": 56.727273, "repay": 104,
        "active_months": 1, "loan_continue_m1m2": 0, "loan_continue_m1m3": 0,
        "loan_continue_m2m3": 1, "loan_continue_all": 0,
        "per_month_plannum": 6, "per_month_amount": 624,
        "month_min": 624, "month_mean": 624, "month_max": 624, "month_std": 0, "month_median": 624,
        "loan_hour_06": 1, "diff_week": 10, "per_loan_time_interval": 3, "exceed_per_interval": 7,
        "new_limit": 624, "loan_exceed_m1": 0, "loan_exceed_m2": -624, "loan_exceed_m3": -624,
        "active_loan_distance": 4, "plannum_06": 1,
    })
    assert len(ft.loan_features(golden.loans, golden.users, SNAP).columns) == 38


def test_loan_window_features(golden):
    df = ft.loan_window_features(golden.loans, SNAP)
    rows = by_uid(df)
    assert len(df.columns) == 2 + 13 * 7
    r1, r2 = rows[1], rows[2]
    assert r1["loan_3_sum"] == 124 and r1["loan_3_count"] == 1 and r1["loan_3_std"] == 0
    assert r1["loan_56_sum"] == 3124 and r1["loan_56_median"] == 3124
    assert r2["loan_77_sum"] == 624
    nonzero = {k for k, v in r1.items() if k.startswith("loan_") and v}
    assert {k.split("_")[1] for k in nonzero} == {"3", "56"}


def test_click_features(golden):
    rows = by_uid(ft.click_features(golden.clicks, SNAP))
    close(rows[1], {
        "interval_weight": 1.910256, "pid_1": 0.4, "pid_2": 0.4, "param_1": 0.2, "param_2": 0.6,
        "click_hour_01": 1, "click_hour_02": 0, "click_hour_03": 0, "click_hour_04": 2,
        "click_hour_05": 1, "click_hour_06": 0,
        "click_month_max": 3, "click_month_min": 1, "click_month_mean": 2, "click_month_median": 2,
        "click_month_std": 1.414214, "click_month_count": 2, "click_month_sum": 4,
        "last_click_interval": 0, "per_interval": 4, "exceed_interval": 4, "per_click_interval": 13,
    })
    close(rows[2], {
        "interval_weight": 0.125, "pid_1": 0.5, "pid_2": 0, "param_1": 0.5, "param_2": 0,
        "click_hour_02": 1, "click_month_std": 0, "click_month_count": 1, "click_month_sum": 1,
        "last_click_interval": 7, "per_interval": 6, "exceed_interval": -1,
    })


def test_order_features(golden):
    rows = by_uid(ft.order_features(golden.orders, SNAP))
    close(rows[1], {"buy_weight": 1.1, "real_buy_weight": 22.4, "real_pay": 224, "discount_ratio": 0.111111,
                    "real_pay_min": 0, "real_pay_max": 224, "real_pay_mean": 112,
                    "real_pay_std": 158.391919, "real_pay_median": 112, "real_pay_count": 2})
    close(rows[2], {"buy_weight": 0.2, "real_buy_weight": 14.4, "real_pay": 72, "discount_ratio": 0,
                    "real_pay_std": 0, "real_pay_count": 1})
    written = by_uid(ft.order_block(golden.orders, SNAP, ["discount_ratio"], as_written=True))
    assert written[1]["discount_ratio"] == pytest.approx(225)
    assert written[2]["discount_ratio"] == 0


def test_training_table(golden):
    rows = by_uid(ft.training_table(golden))
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["label"] == 4.0 and rows[2]["label"] is None and rows[4]["label"] == 5.0
    assert rows[3]["loan_amount"] is None and rows[4]["interval_weight"] is None


def test_scoring_sees_november(golden):
    rows = by_uid(ft.click_features(golden.clicks, Snapshot("2016-12-01")))
    # User 2: the November click is 24 days old (week 3), the September one 76 (week 11).
    assert rows[2]["last_click_interval"] == 3
    assert rows[2]["interval_weight"] == pytest.approx(0.25 + 1 / 12)


def test_training_and_scoring_columns_match(golden):
    train = ft.training_table(golden).drop("label").columns
    score = ft.scoring_table(golden).columns
    assert train == score


def test_click_gap_as_written(golden):
    rows = by_uid(ft.click_block(golden.clicks, SNAP, ["per_interval", "exceed_interval"], as_written=True))
    assert rows[1]["per_interval"] == pytest.approx(2) and rows[1]["exceed_interval"] == pytest.approx(2)


def test_period_helpers(spark, golden):
    from lendsight.operators.aggregates import first_last_event, period_pivot

    loans = ft.usable_loans(golden.loans, SNAP)
    piv = by_uid(period_pivot(loans, "uid", "slot", "amount", [1, 2, 3], "m"))
    assert (piv[1]["m1"], piv[1]["m2"], piv[1]["m3"]) == (624, 3124, 15748)
    fl = by_uid(first_last_event(loans, "uid"))
    assert (fl[1]["last_week"], fl[1]["first_week"]) == (0, 12)


def test_thinned_curve_keeps_ends(spark):
    from lendsight.operators.ranking import sorted_values, thin_ranks

    df = spark.range(1000).selectExpr("cast(id % 97 as double) as v")
    got = [r["rank"] for r in thin_ranks(sorted_values(df, "v"), 11).orderBy("rank").collect()]
    assert got[0] == 1 and got[-1] == 1000 and 10 <= len(got) <= 12
