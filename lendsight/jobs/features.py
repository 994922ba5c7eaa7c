"""Feature jobs: one row per user (and cutoff) from the source tables."""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.plans import codes as cd
from lendsight.plans import features as ft
from lendsight.session import scratch_path
from lendsight.snapshot import CUTOFF, Snapshot, monthly_cutoffs
from lendsight.sources.stored import store, stored_or, stored_path, stored_places
from lendsight.sources.tables import Tables, load_tables

TRAIN = ft.TRAIN_CUTOFF


def _snap(cutoff) -> Snapshot:
    return Snapshot(cutoff)


def user_features(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Age, decoded limit, days and weeks since activation and sex indicators per user."""
    t = load_tables(spark, data_dir)
    return ft.user_features(t.users, _snap(cutoff)).drop(CUTOFF)


def target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masked November loan total per borrower, the training label."""
    return ft.target_labels(load_tables(spark, data_dir).loan_sums)


def loan_features(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """The full loan block per borrower."""
    t = load_tables(spark, data_dir)
    return ft.loan_features(t.loans, t.users, _snap(cutoff)).drop(CUTOFF)


def _loan_part(spark, data_dir, cutoff, names, with_users=False) -> DataFrame:
    t = load_tables(spark, data_dir)
    users = t.users if with_users else None
    return ft.loan_block(t.loans, _snap(cutoff), names, users).drop(CUTOFF)


def loan_amount_weights(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Total decoded amount, total instalments and recency-weighted count and amount."""
    return _loan_part(spark, data_dir, cutoff, ["loan_amount", "plannum", "distanceTimeWeight", "loan_weight"])


def loan_month_stats(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Statistics of monthly decoded loan totals over active history months."""
    return _loan_part(spark, data_dir, cutoff, ["month_min", "month_mean", "month_max", "month_std", "month_median"])


def loan_daypart_shares(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Share of each borrower's loans in each of six parts of the day."""
    return _loan_part(spark, data_dir, cutoff, [f"loan_hour_0{d}" for d in ft.DAYPARTS])


def loan_plan_shares(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Number of loans and the share taken with 1, 3, 6 and 12 instalments."""
    return _loan_part(spark, data_dir, cutoff, [f"plannum_{p:02d}" for p in ft.PLAN_VALUES] + ["plannum_sum"])


def loan_cadence(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Weeks since the last loan, mean gap between loans, and how overdue the next one is."""
    return _loan_part(spark, data_dir, cutoff, ["diff_week", "per_loan_time_interval", "exceed_per_interval"])


def loan_month_activity(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Active history months, month-pair continuity and per-active-month totals."""
    return _loan_part(spark, data_dir, cutoff, [
        "active_months", "loan_continue_m1m2", "loan_continue_m1m3", "loan_continue_m2m3",
        "loan_continue_all", "per_month_plannum", "per_month_amount"])


def loan_limit_excess(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Implied credit limit, monthly totals above the stated limit, activation-to-loan weeks."""
    return _loan_part(spark, data_dir, cutoff, [
        "new_limit", "loan_exceed_m1", "loan_exceed_m2", "loan_exceed_m3", "active_loan_distance"],
        with_users=True)


def repayment_due(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Instalments still due in the cutoff month from loans taken in the history."""
    return _loan_part(spark, data_dir, cutoff, ["repay"])


def loan_window_features(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Decoded loan statistics in 13 disjoint look-back bands."""
    t = load_tables(spark, data_dir)
    return ft.loan_window_features(t.loans, _snap(cutoff)).drop(CUTOFF)


def click_features(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """The full click block per clicking user."""
    t = load_tables(spark, data_dir)
    return ft.click_features(t.clicks, _snap(cutoff)).drop(CUTOFF)


def _click_part(spark, data_dir, cutoff, names) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ft.click_block(t.clicks, _snap(cutoff), names).drop(CUTOFF)


def click_daypart_counts(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Clicks and click shares in each of six parts of the day."""
    return _click_part(spark, data_dir, cutoff, [f"click_hour_0{d}" for d in ft.DAYPARTS]
                       + [f"per_hour_click0{d}" for d in ft.DAYPARTS])


def click_code_shares(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Recency-weighted clicks and smoothed shares per page and parameter code."""
    d = ft.DEFAULT_DOMAINS
    return _click_part(spark, data_dir, cutoff, ["interval_weight"] + [f"pid_{v}" for v in d.pid]
                       + [f"param_{v}" for v in d.param])


def click_month_stats(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Statistics of monthly click counts over the months with clicks."""
    return _click_part(spark, data_dir, cutoff, [
        f"click_month_{s}" for s in ("max", "min", "mean", "median", "std", "count", "sum")])


def click_cadence(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Weeks since the last click, mean gap between click weeks, and its excess."""
    return _click_part(spark, data_dir, cutoff, [
        "last_click_interval", "per_click_interval", "per_interval", "exceed_interval"])


def order_features(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """The full purchase block per buyer."""
    t = load_tables(spark, data_dir)
    return ft.order_features(t.orders, _snap(cutoff)).drop(CUTOFF)


def order_spend_weights(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Recency-weighted purchase count and spend, net payment and discount ratio."""
    t = load_tables(spark, data_dir)
    return ft.order_block(t.orders, _snap(cutoff), ft.ORDER_FEATURES[:4]).drop(CUTOFF)


def order_month_stats(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Statistics of monthly net payment over the months with purchases."""
    t = load_tables(spark, data_dir)
    return ft.order_block(t.orders, _snap(cutoff), ft.ORDER_FEATURES[4:]).drop(CUTOFF)


def user_monthly_activity(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Loans, decoded amount, clicks, purchase lines and net payment per user and history month."""
    return ft.user_monthly_activity(load_tables(spark, data_dir), _snap(cutoff))


def category_domains(spark: SparkSession, data_dir: str, cutoff=TRAIN) -> DataFrame:
    """Observed values of sex, page code and page parameter in the training snapshot."""
    return ft.learn_domains(load_tables(spark, data_dir), _snap(cutoff))


def _code_list(tables: Tables, place: Callable[..., str], known=((), ())) -> DataFrame:
    """The stored list of codes seen in the training history, learned on first use."""
    path = place("code_list", known)
    return stored_or(tables.spark, path, lambda: store(cd.learn_codes(tables.clicks, _snap(TRAIN), known), path))


def open_code_vectors(spark: SparkSession, data_dir: str, cutoffs=(TRAIN, ft.SCORE_CUTOFF)) -> DataFrame:
    """Each user's page and parameter codes as a sparse vector over the codes of the training history."""
    tables = load_tables(spark, data_dir)
    codes = _code_list(tables, stored_places(spark, data_dir))
    return cd.code_vectors(tables.clicks, [_snap(c) for c in cutoffs], codes)


def _learned_domains(tables: Tables, place: Callable[..., str]) -> ft.Domains:
    """Codes with a column of their own: the known ones, and each sex in the register when first asked."""
    path = place("category_domains")
    learned = stored_or(tables.spark, path, lambda: store(ft.learn_domains(tables, _snap(TRAIN)).where("domain = 'sex'"), path))
    return ft.domains_from_table(learned)


def _with_other_codes(table: DataFrame, tables: Tables, snaps, place: Callable[..., str]) -> DataFrame:
    """Add codes without a column of their own as one vector, if the training history has any."""
    known = ft.DEFAULT_DOMAINS
    codes = _code_list(tables, place, (known.pid, known.param))
    return table if codes.isEmpty() else cd.attach_codes(table, tables.clicks, snaps, codes, scratch_path(tables.spark, "code_vectors"))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with all feature blocks as of 2016-11-01 and the masked label, stored for modelling."""
    tables, place = load_tables(spark, data_dir), stored_places(spark, data_dir)
    table = ft.training_table(tables, domains=_learned_domains(tables, place))
    return store(_with_other_codes(table, tables, _snap(TRAIN), place), place("training_table", ft.FEATURE_FORMAT))


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with the training feature columns as of 2016-12-01, no label, stored for prediction."""
    tables, place = load_tables(spark, data_dir), stored_places(spark, data_dir)
    table = ft.scoring_table(tables, domains=_learned_domains(tables, place))
    return store(_with_other_codes(table, tables, _snap(ft.SCORE_CUTOFF), place), place("scoring_table", ft.FEATURE_FORMAT))


def stored_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table last stored for these source files; built if there is none."""
    return stored_or(spark, stored_path(spark, data_dir, "training_table", ft.FEATURE_FORMAT),
                     lambda: training_table(spark, data_dir))


def stored_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring table last stored for these source files; built if there is none."""
    return stored_or(spark, stored_path(spark, data_dir, "scoring_table", ft.FEATURE_FORMAT),
                     lambda: scoring_table(spark, data_dir))


def backtest_feature_snapshots(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """The training table's columns at every monthly cutoff, with the masked total borrowed in the month that follows.

    Cutoffs follow the months that the logs cover, unless ``first`` and ``last`` name others. The label is
    null where that month isn't over yet.
    """
    tables, place = load_tables(spark, data_dir), stored_places(spark, data_dir)
    snaps = monthly_cutoffs(first, last) if first and last else [Snapshot(c) for c in ft.covered_cutoffs(tables)]
    table = ft.backtest_snapshots(tables, snaps, _learned_domains(tables, place))
    return _with_other_codes(table, tables, snaps, place)


def feature_store_refresh(spark: SparkSession, data_dir: str, out: str | None = None,
                          cutoffs=(dt.date(2016, 9, 1), dt.date(2016, 10, 1), dt.date(2016, 11, 1),
                                   dt.date(2016, 12, 1))) -> DataFrame:
    """User features for several monthly cutoffs merged into a table partitioned
    by cutoff; rewriting a cutoff replaces only that cutoff's rows, so re-running
    after a stop leaves every ``(cutoff, uid)`` exactly once."""
    from lendsight.session import checkpoint_root
    from lendsight.sources.sinks import materialize_features

    import hashlib
    import posixpath

    out = out or posixpath.join(checkpoint_root(spark), "lendsight", "feature_store",
                                hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16], "user_features")
    t = load_tables(spark, data_dir)
    feats = ft.user_features(t.users, [Snapshot(c) for c in cutoffs])
    return materialize_features(feats, out, cutoffs)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each model feature shifts between the November and December snapshots."""
    from lendsight.plans.drift import feature_drift as drift
    from lendsight.plans.model import feature_columns

    train = stored_training_table(spark, data_dir).drop("label").withColumn(CUTOFF, F.lit(ft.TRAIN_CUTOFF))
    score = stored_scoring_table(spark, data_dir).withColumn(CUTOFF, F.lit(ft.SCORE_CUTOFF))
    both = train.unionByName(score)
    return drift(both, [c for c in feature_columns(both) if c != cd.OTHER_CODES], ft.TRAIN_CUTOFF, ft.SCORE_CUTOFF)
