"""Several snapshots built from shared monthly aggregates equal the same snapshots built one by one."""

import math
import os

import pytest
from pyspark.sql import functions as F

from lendsight.plans import features as ft
from lendsight.snapshot import Snapshot, monthly_cutoffs
from lendsight.sources.tables import load_tables

BLOCKS = {
    "loans": lambda t, s: ft.loan_features(t.loans, t.users, s),
    "clicks": lambda t, s: ft.click_features(t.clicks, s),
    "orders": lambda t, s: ft.order_features(t.orders, s),
}


@pytest.mark.parametrize("block", BLOCKS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_months_equal_single_snapshots(spark, data_root, block, folder):
    tables = load_tables(spark, os.path.join(data_root, folder))
    snaps = monthly_cutoffs("2016-08-01", "2017-01-01")
    together = BLOCKS[block](tables, snaps)
    found = {(r["cutoff"], r["uid"]): r for r in together.collect()}
    n = 0
    for snap in snaps:
        alone = BLOCKS[block](tables, snap)
        assert alone.columns == together.columns and [f.dataType for f in alone.schema] == [f.dataType for f in together.schema]
        for want in alone.collect():
            got = found[snap.cutoff, want["uid"]]
            n += 1
            for name, a, b in zip(alone.columns, want, got):
                assert a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)), (name, a, b)
    assert n == len(found) > 100


def test_events_are_aggregated_before_snapshots_share_them(spark, data_root):
    tables = load_tables(spark, os.path.join(data_root, "sf0.001"))
    plan = ft.click_features(tables.clicks, monthly_cutoffs("2016-09-01", "2016-12-01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate [uid") < plan.index("Relation")


def test_longer_histories_and_midnights(spark, golden):
    # Two snapshots with one history month each: an event at midnight on a month start belongs to the later month.
    snaps = [Snapshot("2016-11-01", 1), Snapshot("2016-12-01", 1)]
    rows = ft.loan_features(golden.loans, golden.users, snaps).select("cutoff", "uid", "plannum_sum", "diff_week").orderBy("cutoff", "uid")
    assert [tuple(r)[1:] for r in rows.collect()] == [(1, 2, 0), (1, 1, 4), (4, 1, 2)]
