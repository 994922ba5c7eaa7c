import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lendsight.operators.distribution import kernel_density, normal_qq
from lendsight.plans import profiling
from lendsight.plans.features import backtest_snapshots
from lendsight.snapshot import Snapshot
from lendsight.sources import ingest
from conftest import FrameTables, _ts


def test_equal_values_have_no_density_and_no_correlation(spark):
    df = spark.createDataFrame([(3.0,)] * 5, "v double")
    assert kernel_density(df, "v").count() == 0
    rows = normal_qq(df, "v").collect()
    assert len(rows) == 5 and all(r.r is None and r.value == 3.0 for r in rows)


def test_storing_without_an_accepted_row(spark, tmp_path):
    rows = spark.range(3).withColumn("month", F.lit(8))
    accepted, rejected = ingest.store(rows.limit(0), rows, os.path.join(tmp_path, "out"), ["month"])
    assert accepted.count() == 0 and accepted.columns == ["id", "month"] and rejected.count() == 3


def test_backtest_labels(golden):
    snaps = [Snapshot(dt.date(2016, m, 1)) for m in (10, 11, 12)]
    rows = backtest_snapshots(golden, snaps).select("cutoff", "uid", "label").collect()
    label = {(r.cutoff.month, r.uid): r.label for r in rows}
    assert len(rows) == len(label) == 12
    assert label[11, 1] == 4.0 and label[11, 4] == 5.0 and label[11, 2] == 0.0  # the lender's totals
    assert label[10, 1] > 5.0 and label[10, 4] == 0.0  # from the loan log
    assert all(label[12, u] is None for u in (1, 2, 3, 4))


def test_base_search_adds_up_amounts_beyond_a_long(spark):
    # Made-up loans: with base 2 each decodes to 2 ** 62 - 1 and their sum needs more than 63 bits; 31.5 is exactly 2 ** 63 with base 4.
    rows = {"t_loan": [(1, _ts("2016-11-02 10:00:00"), 62.0, 1)] * 3 + [(2, _ts("2016-11-03 10:00:00"), 31.5, 1)],
            "t_loan_sum": [(1, 11, 2.0), (2, 11, 2.0)]}
    tables = FrameTables(spark, rows)
    found = {r["base"]: r for r in profiling.mask_base_search(tables.loans, tables.loan_sums).collect()}
    assert len(found) == 9 and (found[2]["users"], found[3]["users"], found[4]["users"]) == (2, 1, 0)
    assert found[2]["mean_abs_diff"] == pytest.approx((3 * 2.0 ** 62 + 2 ** 31.5) / 2)
