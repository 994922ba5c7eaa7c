"""Monthly user sketches: added day by day in any order and twice, they say the same as one reading."""

import os

from pyspark.sql import functions as F

from lendsight.jobs import profiling as jp
from lendsight.plans.retention import add_activity, retention


def test_days_added_in_any_order(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    whole = jp.activity_retention(spark, folder).where("table_name = 't_loan'").orderBy("month", "later_month").collect()
    loans = spark.read.parquet(os.path.join(folder, "t_loan.parquet"))
    path = str(tmp_path / "summaries")
    for part in (2, 0, 1, 2):
        add_activity(loans.where(F.dayofmonth("loan_time") % 3 == part), "t_loan", "loan_time", path)
    assert retention(spark, path).orderBy("month", "later_month").select(*whole[0].__fields__).collect() == whole


def test_estimates_of_many_users(spark, tmp_path):
    # Made-up activity: 300,000 users in May, a third of them again in June, with 100,000 new ones.
    users = spark.range(400_000).select(F.col("id").alias("uid"))
    events = users.where("uid < 300000").selectExpr("uid", "DATE '2016-05-09' AS t").union(
        users.where("uid >= 200000").selectExpr("uid", "DATE '2016-06-30' AS t"))
    path = str(tmp_path / "summaries")
    add_activity(events, "visits", "t", path)
    row = retention(spark, path).first()
    assert abs(row["users"] - 300_000) < 0.03 * 400_000 and abs(row["returning"] - 100_000) < 0.03 * 400_000
