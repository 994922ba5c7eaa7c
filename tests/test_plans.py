"""Plan checks: no Python in the hot path, windows partitioned (or over bounded
tables), filters pushed into the scans, and per-user aggregates combined before
their shuffles."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from lendsight.jobs import features as jf
from lendsight.jobs import profiling as jp
from lendsight.operators.transforms import attach_features

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _partitioned(line: str) -> bool:
    """Whether a window's specification starts with partition keys (not an
    ordering or the frame)."""
    spec = line.split("windowspecdefinition(", 1)[1]
    first = spec.split(", ", 1)[0]
    return not (first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [jf.training_table, jf.backtest_feature_snapshots, jp.profile_columns,
                                 jp.sorted_clicks_per_user_curve, jp.label_normal_qq, jp.borrower_funnel,
                                 jp.top_clickers])
def test_no_python_and_no_unbounded_unpartitioned_window(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        line = line.strip()
        if "Window [" not in line or _partitioned(line):
            continue
        # Unpartitioned windows run only over bounded tables: the per-bucket
        # totals of a rank computation, or the k rows of a top-k.
        assert "_bucket" in line or "_bcnt" in line or "TakeOrderedAndProject" in plan, line


def test_history_filter_reaches_the_scan(spark, data_root):
    text = _formatted(jf.click_features(spark, os.path.join(data_root, "sf0.01")))
    pushed = [ln for ln in text.splitlines() if ln.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(click_time,2016-08-01T00:00)" in ln and "LessThan(click_time,2016-11-01T00:00)" in ln
               for ln in pushed)
    assert any(ln.startswith("ReadSchema: struct<uid:bigint,click_time:timestamp_ntz,pid:int,param:int>")
               for ln in text.splitlines())


def test_click_aggregates_combine_before_shuffling(spark, data_root):
    lines = _plan(jf.click_features(spark, os.path.join(data_root, "sf0.01"))).splitlines()
    exchanges = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning" in ln]
    assert exchanges
    for i in exchanges:
        below = next(ln for ln in lines[i + 1:] if "Aggregate" in ln or "Scan" in ln)
        assert "Aggregate" in below and "partial_" in below, below


def _exchanged(df) -> list[int]:
    """How many columns each exchange of the plan moves."""
    return [int(n) for n in re.findall(r"\) \w*Exchange *\nInput \[(\d+)\]", _formatted(df))]


def test_look_back_bands_become_wide_after_the_shuffles(spark, data_root):
    bands = jf.loan_window_features(spark, os.path.join(data_root, "sf0.001"))
    assert len(bands.columns) == 92
    assert _exchanged(bands) and max(_exchanged(bands)) < 20


def test_a_wide_block_is_joined_as_one_column(spark):
    block = spark.range(5).select("id", *[(F.col("id") + i).alias(f"c{i}") for i in range(50)])
    out = attach_features(spark.range(8), [block], "id")
    assert _exchanged(out) and max(_exchanged(out)) <= 2
    rows = {r["id"]: r for r in out.collect()}
    assert out.columns == block.columns and len(rows) == 8
    assert list(rows[4]) == [4, *range(4, 54)] and list(rows[7]) == [7] + [None] * 50
