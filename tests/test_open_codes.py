"""Any number of page codes: one sparse vector, the same list for training and scoring, and models that read it."""

import os

import pytest
from pyspark.sql import functions as F

from lendsight.jobs import features as jf
from lendsight.plans import features as ft
from lendsight.sources.tables import TABLE_NAMES

CODES = 10_000


@pytest.fixture(scope="module")
def wide_log(spark, data_root, tmp_path_factory):
    """The smallest tables, with made-up clicks on 10,000 further pages: each user sees those with their own last two digits."""
    source, out = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("wide"))
    for name in TABLE_NAMES:
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "t_click":
            users = spark.read.parquet(os.path.join(source, "t_user.parquet")).select("uid")
            pages = spark.range(CODES).select((F.col("id") + 1000).cast("int").alias("pid"))
            more = users.join(pages, F.col("uid") % 100 == F.col("pid") % 100).selectExpr(
                "uid", "TIMESTAMP_NTZ '2016-10-03 10:00:00' AS click_time", "pid", "1 AS param")
            table = table.unionByName(more.unionByName(more.withColumn("click_time", F.expr("TIMESTAMP_NTZ '2016-11-03 10:00:00'"))
                                                       .withColumn("pid", F.col("pid") + 5000)))
        table.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_ten_thousand_codes_make_one_column(spark, wide_log):
    train, score = jf.training_table(spark, wide_log), jf.scoring_table(spark, wide_log)
    assert set(score.columns) == set(train.columns) - {"label"} and len(train.columns) < 300
    digits = {r[0] for r in train.select(F.col("uid") % 100).distinct().collect()}
    for table in (train, score):
        rows = table.select("uid", "other_codes", "pid_1").collect()
        assert {r["other_codes"].size for r in rows} == {len(digits) * CODES // 100}
    row = train.orderBy("uid").first()
    assert row["other_codes"].numNonzeros() == CODES // 100
    known = [row[c] for c in train.columns if c.startswith("pid_")]
    assert 0.9 < sum(known) + row["other_codes"].values.sum() < 1


def test_back_test_has_the_training_columns(spark, wide_log):
    table = jf.backtest_feature_snapshots(spark, wide_log)
    assert set(table.columns) == set(jf.stored_training_table(spark, wide_log).columns) | {"cutoff"}
    assert [r[0].month for r in table.select("cutoff").distinct().orderBy("cutoff").collect()] == [9, 10, 11, 12]


def test_stray_rows_open_no_snapshot(golden):
    assert [c.month for c in ft.covered_cutoffs(golden)] == [9, 10, 11, 12]
    assert [c.month for c in ft.covered_cutoffs(golden, least=0.9)] == [11]
