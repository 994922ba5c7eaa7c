"""Profiling, frequency, distribution and reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.functions.scalar import month_start
from lendsight.operators import distribution as dist
from lendsight.operators.ranking import sorted_values, top_entities, value_counts
from lendsight.operators.transforms import outliers
from lendsight.plans import lending
from lendsight.plans import profiling as pf
from lendsight.plans.retention import add_activity, retention
from lendsight.session import scratch_path
from lendsight.sources.tables import TABLE_NAMES, load_tables

# Default threshold of the outlier report, in masked units (about 390,000 decoded).
HEAVY_THRESHOLD = 8.0
CLICK_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _logs(t, names=("t_loan", "t_click", "t_order")):
    return {n: t[n] for n in names}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, counts, moments and exact quartiles of every column of the five tables."""
    t = load_tables(spark, data_dir)
    return pf.profile_columns({n: t[n] for n in TABLE_NAMES})


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profile with approximate quartiles, one pass per table."""
    t = load_tables(spark, data_dir)
    return pf.profile_columns({n: t[n] for n in TABLE_NAMES}, approx=True)


def click_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per page code."""
    return value_counts(load_tables(spark, data_dir).clicks, "pid", count_name="clicks")


def click_param_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per page parameter code."""
    return value_counts(load_tables(spark, data_dir).clicks, "param", count_name="clicks")


def order_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per product category."""
    return value_counts(load_tables(spark, data_dir).orders, "cate_id", count_name="lines")


def activation_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users activated per calendar month."""
    return value_counts(load_tables(spark, data_dir).users, month_start("active_date"), "month", "users")


def loan_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per hour of the day."""
    return value_counts(load_tables(spark, data_dir).loans, F.hour("loan_time"), "hour", "loans")


def clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user over the whole click log."""
    return value_counts(load_tables(spark, data_dir).clicks, "uid", count_name="clicks")


def loan_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the stored (masked) loan amounts."""
    loans = load_tables(spark, data_dir).loans
    return dist.histogram(loans.where(dist.finite("loan_amount")), "loan_amount")


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the masked November loan totals."""
    sums = load_tables(spark, data_dir).loan_sums
    return dist.histogram(sums.where(dist.finite("loan_sum")), "loan_sum")


def user_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of user ages."""
    return dist.histogram(load_tables(spark, data_dir).users, "age")


def click_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of clicks per user."""
    return dist.histogram(clicks_per_user(spark, data_dir), "clicks")


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and rows per user of each log."""
    t = load_tables(spark, data_dir)
    return pf.activity_summary(_logs(t, ("t_loan", "t_click", "t_order", "t_loan_sum")))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per log and calendar month."""
    return pf.monthly_active_users(_logs(load_tables(spark, data_dir)))


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct active users per log and calendar month."""
    return pf.approx_monthly_active_users(_logs(load_tables(spark, data_dir)))


def label_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the masked November loan totals on 100 points."""
    return dist.kernel_density(load_tables(spark, data_dir).loan_sums, "loan_sum")


def label_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal probability plot of the masked November loan totals."""
    return dist.normal_qq(load_tables(spark, data_dir).loan_sums, "loan_sum")


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The November label over every registered user, 0 for non-borrowers."""
    t = load_tables(spark, data_dir)
    return pf.label_coverage(t.users, t.loan_sums)


def over_limit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers at or above their credit limit per month, against the rest."""
    t = load_tables(spark, data_dir)
    return pf.over_limit_counts(t.loans, t.users)


def mask_base_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate masking bases ranked by how well November loans reconcile."""
    t = load_tables(spark, data_dir)
    return pf.mask_base_search(t.loans, t.loan_sums)


def reconcile_november_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded November loans per user against the decoded November total."""
    t = load_tables(spark, data_dir)
    return pf.reconcile_month(t.loans, t.loan_sums)


def top_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the most clicks."""
    return top_entities(load_tables(spark, data_dir).clicks, "uid", 5, "clicks")


def top_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the most loans."""
    return top_entities(load_tables(spark, data_dir).loans, "uid", 5, "loans")


def sorted_label_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every masked November total with its ascending rank."""
    sums = load_tables(spark, data_dir).loan_sums
    vals = sums.select(F.col("loan_sum").alias("value")).where(~F.isnan("value"))
    return sorted_values(vals, "value").select("rank", "value")


def sorted_clicks_per_user_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in ascending order with ranks."""
    return sorted_values(clicks_per_user(spark, data_dir), "clicks").select("rank", "clicks")


def heavy_borrowers(spark: SparkSession, data_dir: str, threshold: float = HEAVY_THRESHOLD) -> DataFrame:
    """Label rows above a masked threshold."""
    return outliers(load_tables(spark, data_dir).loan_sums, "loan_sum", threshold)


def approx_clicks_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of clicks per user in one aggregate."""
    per = clicks_per_user(spark, data_dir)
    q = per.agg(F.percentile_approx("clicks", list(CLICK_PERCENTILES), 10000).alias("q"))
    ps = F.array(*[F.lit(p) for p in CLICK_PERCENTILES])
    return q.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("clicks"))).alias("e")).select(
        F.col("e.p").alias("p"), F.col("e.clicks").cast("long").alias("clicks"))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in each log."""
    return pf.duplicate_rows_report(_logs(load_tables(spark, data_dir)))


def orphan_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows and users whose uid is missing from the register."""
    t = load_tables(spark, data_dir)
    return pf.orphan_event_users(t.users, _logs(t, ("t_loan", "t_click", "t_order", "t_loan_sum")))


def borrower_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly clickers, buyers and borrowers and their overlaps."""
    t = load_tables(spark, data_dir)
    return pf.borrower_funnel(t.loans, t.clicks, t.orders)


def credit_limit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per initial credit limit and their running total."""
    return lending.credit_limit_distribution(load_tables(spark, data_dir).users)


def loans_by_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, borrowers and amount per page viewed last before the loan."""
    t = load_tables(spark, data_dir)
    return lending.loans_by_last_page(t.loans, t.clicks)


def repayment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money lent, instalments due and balance outstanding per calendar month."""
    return lending.repayment_calendar(load_tables(spark, data_dir).loans)


def reconciliation_diff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between November totals and the loan log, masked and decoded, in ten bins each."""
    t = load_tables(spark, data_dir)
    return pf.reconciliation_differences(t.loans, t.loan_sums)


def activity_retention(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """How many users of one month are active again in a later one, per log.

    The logs' activity is added to the monthly summaries in the folder ``summaries``; given the same folder again with
    only new days in ``data_dir``, the job never rereads old logs.
    """
    path = summaries or scratch_path(spark, "activity")
    tables = load_tables(spark, data_dir)
    for name, ts in (("t_loan", "loan_time"), ("t_click", "click_time"), ("t_order", "buy_time")):
        add_activity(tables[name], name, ts, path)
    return retention(spark, path)
