"""Point-in-time feature blocks.

Each block turns one event log into one row per ``(cutoff, uid)`` for the
entities with history in it. A block is one aggregate over a single scan:
sums, conditional counts and a short array of monthly totals, from which
ratios, monthly statistics and cadence measures are derived. Spark combines
rows map-side, so a user with a third of all rows leaves each task as one row.

Sub-blocks (for example only the daypart shares) are projections of the full
block; Catalyst prunes the aggregate expressions they do not use.
"""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.functions.scalar import (
    age_days, age_weeks, array_stats, daypart, decode_amount, decode_or_zero, mask_amount,
    month_start, net_payment, recency_weight,
)
from lendsight.operators.aggregates import cadence, slot_totals
from lendsight.operators.transforms import attach_features, one_hot
from lendsight.plans import monthly as mt
from lendsight.snapshot import (
    CUTOFF, Snapshot, Snapshots, as_snapshots, cutoff_expr, month_slot, snapshot_keys, tag_history, ts_literal,
    with_cutoff,
)

KEY = "uid"
KEYS = [CUTOFF, KEY]

TRAIN_CUTOFF = dt.date(2016, 11, 1)
SCORE_CUTOFF = dt.date(2016, 12, 1)

# Instalment plans offered by the lender.
PLAN_VALUES = (1, 3, 6, 12)
# Dayparts 1..6 (see ``functions.daypart``).
DAYPARTS = (1, 2, 3, 4, 5, 6)
# Upper edges of the disjoint look-back bands in days; a band is lo < age <= hi.
BAND_EDGES = (0, 3, 7, 14, 21, 28, 35, 42, 49, 56, 63, 70, 77, 84)
BAND_STATS = ("min", "max", "mean", "std", "count", "sum", "median")
# Horizon in weeks used as the gap of an entity with a single event or week.
CADENCE_HORIZON = 13


@dataclass(frozen=True)
class Domains:
    """Value lists of the open category codes. The defaults are the codes known so far;
    :func:`domains_from_table` adds those learned from a training history."""

    sex: Sequence[int] = (1, 2)
    pid: Sequence[int] = tuple(range(1, 11))
    param: Sequence[int] = tuple(range(1, 49))


DEFAULT_DOMAINS = Domains()
# Raised when feature definitions change, so that tables stored before are not reused.
FEATURE_FORMAT = 3


def _months(snaps: Snapshots) -> int:
    return as_snapshots(snaps)[0].months


def _slot_pairs(months: int):
    return list(itertools.combinations(range(1, months + 1), 2))


# ---------------------------------------------------------------- users

def user_features(users: DataFrame, snaps: Snapshots, sex_values: Sequence[int] = DEFAULT_DOMAINS.sex) -> DataFrame:
    """Per registered user and cutoff: age, decoded limit, days and weeks since
    activation (negative when activated on or after the cutoff), sex indicators."""
    snaps = as_snapshots(snaps)
    if len(snaps) == 1:
        base = users.withColumn(CUTOFF, F.lit(snaps[0].cutoff))
    else:
        base = users.withColumn(CUTOFF, F.explode(F.array(*[F.lit(s.cutoff) for s in snaps])))
    day = F.datediff(F.col(CUTOFF), F.col("active_date"))
    return base.select(
        CUTOFF, KEY, "age", decode_amount("limit").alias("limit"),
        day.alias("day"), age_weeks(day).alias("week"), *one_hot("sex", sex_values))


# ---------------------------------------------------------------- loans

def usable_loans(loans: DataFrame, snaps: Snapshots) -> DataFrame:
    """History loans with a user, a positive plan and a decodable amount, with
    their age, week, recency weight, history month and daypart."""
    months = _months(snaps)
    keys, cut = snapshot_keys(snaps), cutoff_expr(snaps)
    hist = tag_history(loans.where(F.col(KEY).isNotNull()), "loan_time", snaps)
    days = age_days("loan_time", cut)
    return (hist.select(*keys, "loan_time", "plannum", decode_amount("loan_amount").alias("amount"))
            .where((F.col("plannum") > 0) & F.col("amount").isNotNull())
            .select(*keys, "amount", "plannum", days.alias("days"),
                    month_slot("loan_time", months, cut).alias("slot"), daypart("loan_time").alias("daypart"))
            .withColumn("week", age_weeks("days"))
            .withColumn("weight", recency_weight("week")))


def loan_summary(loans: DataFrame, snaps: Snapshots) -> DataFrame:
    """Entity-level loan aggregates per ``(cutoff, uid)``: totals, shares,
    per-month totals array and cadence inputs. The basis of every loan block."""
    if mt.shareable(snaps):
        return _loan_summaries(loans, snaps).withColumn("mstats", array_stats("month_totals"))
    months = _months(snaps)
    keys = snapshot_keys(snaps)
    repay = F.when(F.col("plannum") >= F.lit(months + 1) - F.col("slot"),
                   F.col("amount") / F.col("plannum")).otherwise(F.lit(0.0))
    agg = usable_loans(loans, snaps).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("loan_amount"),
        F.sum("plannum").cast("long").alias("plannum"),
        F.sum("weight").alias("distanceTimeWeight"),
        F.sum(F.col("weight") * F.col("amount")).alias("loan_weight"),
        F.sum(repay).alias("repay"),
        F.min("week").alias("wk_min"), F.max("week").alias("wk_max"),
        F.max("amount").alias("amt_max"),
        slot_totals(F.col("amount"), F.col("slot"), months).alias("month_totals"),
        *[F.expr(f"count_if(daypart = {d}) AS dp{d}") for d in DAYPARTS],
        *[F.expr(f"count_if(plannum = {int(p)}) AS pl{p}") for p in PLAN_VALUES],
    )
    return with_cutoff(agg.withColumn("mstats", array_stats(F.col("month_totals"))), snaps)


def _loan_summaries(loans: DataFrame, snaps: Snapshots) -> DataFrame:
    """The same for several snapshots, from one aggregate per user and month."""
    amount, plan = F.col("amount"), F.col("plannum")
    plain = {"n": ("sum", F.lit(1).cast("long")), "loan_amount": ("sum", amount), "plannum_total": ("sum", plan.cast("long")),
             "amt_max": ("max", amount), **mt.count_ifs("daypart", DAYPARTS, "dp"), **mt.count_ifs("plannum", PLAN_VALUES, "pl")}

    def recent(week, k):
        return {"distanceTimeWeight": ("sum", recency_weight(week)), "loan_weight": ("sum", recency_weight(week) * amount),
                "repay": ("sum", F.when(plan >= k, amount / plan).otherwise(0.0)), "wk_min": ("min", week), "wk_max": ("max", week)}

    rows = mt.history(loans, "loan_time", snaps).select(
        KEY, "loan_time", "plannum", decode_amount("loan_amount").alias("amount"), daypart("loan_time").alias("daypart"))
    monthly = mt.by_month(rows.where((plan > 0) & amount.isNotNull()), "loan_time", _months(snaps), plain, recent)
    return mt.for_cutoffs(monthly, snaps, mt.hows(plain), mt.hows(recent(F.lit(0), 1)), "loan_amount", "month_totals").withColumnRenamed(
        "plannum_total", "plannum")


def _loan_columns(s: DataFrame, months: int) -> dict:
    n = F.col("n")
    st = F.col("mstats")
    active = st["count"]
    cols = {
        "loan_amount": F.col("loan_amount"),
        "plannum": F.col("plannum"),
        "distanceTimeWeight": F.col("distanceTimeWeight"),
        "loan_weight": F.col("loan_weight"),
        "repay": F.col("repay"),
        "active_months": active.cast("int"),
    }
    act = [F.element_at("month_totals", i).isNotNull() for i in range(1, months + 1)]
    for i, j in _slot_pairs(months):
        cols[f"loan_continue_m{i}m{j}"] = (act[i - 1] == act[j - 1]).cast("int")
    all_active = act[0]
    for a in act[1:]:
        all_active = all_active & a
    cols["loan_continue_all"] = all_active.cast("int")
    cols["per_month_plannum"] = F.col("plannum") / active
    cols["per_month_amount"] = F.col("loan_amount") / active
    cols["month_min"] = st["min"]
    cols["month_mean"] = st["mean"]
    cols["month_max"] = st["max"]
    cols["month_std"] = st["std"]
    cols["month_median"] = st["median"]
    for d in DAYPARTS:
        cols[f"loan_hour_0{d}"] = F.col(f"dp{d}") / n
    gap = cadence(F.col("wk_min"), F.col("wk_max"), n, CADENCE_HORIZON)
    cols["diff_week"] = F.col("wk_min").cast("int")
    cols["per_loan_time_interval"] = gap
    cols["exceed_per_interval"] = F.col("wk_min") - gap
    for p in PLAN_VALUES:
        cols[f"plannum_{p:02d}"] = F.col(f"pl{p}") / n
    cols["plannum_sum"] = n
    return cols


def _limit_columns(months: int) -> dict:
    limit = F.col("_limit")
    cols = {"new_limit": F.greatest(limit, F.col("amt_max"))}
    for i in range(1, months + 1):
        cols[f"loan_exceed_m{i}"] = F.when(limit.isNull(), F.lit(0).cast("long")).otherwise(
            F.coalesce(F.element_at("month_totals", i), F.lit(0).cast("long")) - limit)
    active_week = age_weeks(F.datediff(F.col(CUTOFF), F.col("_active")))
    cols["active_loan_distance"] = F.coalesce(active_week - F.col("wk_max"), F.lit(0)).cast("int")
    return cols


def _with_user_limits(summary: DataFrame, users: DataFrame) -> DataFrame:
    dim = users.select(F.col(KEY), decode_amount("limit").alias("_limit"), F.col("active_date").alias("_active"))
    return summary.join(dim, KEY, "left")




def loan_features(loans: DataFrame, users: DataFrame, snaps: Snapshots) -> DataFrame:
    """The loan block: totals, recency weights, monthly statistics, daypart and
    plan shares, cadence, month continuity, limit excess and repayment due."""
    months = _months(snaps)
    s = _with_user_limits(loan_summary(loans, snaps), users)
    cols = _loan_columns(s, months)
    cols.update(_limit_columns(months))
    order = loan_feature_names(months)
    return s.select(*KEYS, *[cols[c].alias(c) for c in order])


def loan_feature_names(months: int = 3) -> list[str]:
    pairs = [f"loan_continue_m{i}m{j}" for i, j in _slot_pairs(months)]
    return (["loan_amount", "plannum", "distanceTimeWeight", "loan_weight", "repay", "active_months"]
            + pairs + ["loan_continue_all", "per_month_plannum", "per_month_amount",
                       "month_min", "month_mean", "month_max", "month_std", "month_median"]
            + [f"loan_hour_0{d}" for d in DAYPARTS]
            + ["diff_week", "per_loan_time_interval", "exceed_per_interval", "new_limit"]
            + [f"loan_exceed_m{i}" for i in range(1, months + 1)]
            + ["active_loan_distance"] + [f"plannum_{p:02d}" for p in PLAN_VALUES] + ["plannum_sum"])


def loan_block(loans: DataFrame, snaps: Snapshots, names: Sequence[str], users: DataFrame | None = None) -> DataFrame:
    """A projection of the loan block; needs ``users`` only for limit columns."""
    months = _months(snaps)
    s = loan_summary(loans, snaps)
    cols = _loan_columns(s, months)
    if users is not None:
        s = _with_user_limits(s, users)
        cols.update(_limit_columns(months))
    return s.select(*KEYS, *[cols[c].alias(c) for c in names])


def _band(days, edges: Sequence[int]):
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (days > F.lit(lo)) & (days <= F.lit(hi))
        expr = F.when(cond, F.lit(hi)) if expr is None else expr.when(cond, F.lit(hi))
    return expr


def loan_window_features(loans: DataFrame, snaps: Snapshots, edges: Sequence[int] = BAND_EDGES,
                         prefix: str = "loan") -> DataFrame:
    """Min, max, mean, std, count, sum and median of decoded loan amounts in
    disjoint look-back bands ``lo < age_days <= hi``.

    Every borrower with history gets a row; a band without loans is all 0.
    Statistics are computed in long form per ``(cutoff, uid, band)``, so each exact
    median buffers only that band's distinct amounts. A map from band to statistics then
    makes them wide: it holds at most one entry per band, and rows stay short in the shuffle.
    """
    keys = snapshot_keys(snaps)
    usable = usable_loans(loans, snaps).withColumn("band", _band(F.col("days"), edges))
    long = usable.groupBy(*keys, "band").agg(
        F.min("amount").cast("double").alias("min"), F.max("amount").cast("double").alias("max"),
        F.avg("amount").alias("mean"), F.coalesce(F.stddev_samp("amount"), F.lit(0.0)).alias("std"),
        F.count(F.lit(1)).cast("double").alias("count"), F.sum("amount").cast("double").alias("sum"),
        F.median("amount").alias("median"))
    # Loans outside all bands go under 0, which no band ends at.
    entry = F.struct(F.coalesce("band", F.lit(0)), F.struct(*BAND_STATS))
    bands = long.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("bands"))
    idle = F.struct(*[F.lit(0.0).alias(stat) for stat in BAND_STATS])
    wide = bands.select(*keys, *[F.coalesce(F.col("bands")[hi], idle).alias(f"_{hi}") for hi in edges[1:]])
    return with_cutoff(wide.select(*keys, *[F.expr(f"`_{hi}`.`{stat}` AS `{prefix}_{hi}_{stat}`")
                                            for hi in edges[1:] for stat in BAND_STATS]), snaps)


# ---------------------------------------------------------------- clicks

def history_clicks(clicks: DataFrame, snaps: Snapshots) -> DataFrame:
    months = _months(snaps)
    keys, cut = snapshot_keys(snaps), cutoff_expr(snaps)
    hist = tag_history(clicks.where(F.col(KEY).isNotNull()), "click_time", snaps)
    return hist.select(*keys, "pid", "param",
                       age_weeks(age_days("click_time", cut)).alias("week"),
                       month_slot("click_time", months, cut).alias("slot"),
                       daypart("click_time").alias("daypart"))


def distinct_weeks(week, months: int):
    """Number of distinct history weeks as a bitmask count.

    History ages are below ``31 * months`` days, so weeks are small integers;
    OR-ing one bit per week keeps the aggregate a plain hash aggregate
    (code-generated, fixed-size buffer) instead of collecting sets.
    """
    if (31 * months + 3) // 7 < 63:
        return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), week))).cast("long")
    return F.size(F.collect_set(week)).cast("long")


def click_summary(clicks: DataFrame, snaps: Snapshots, domains: Domains = DEFAULT_DOMAINS) -> DataFrame:
    """Entity-level click aggregates per ``(cutoff, uid)``.

    Spark combines rows before the shuffle, so one row per user and snapshot
    leaves each task, however many clicks a user makes.
    """
    if mt.shareable(snaps):
        return _click_summaries(clicks, snaps, domains).withColumn("mstats", array_stats("month_counts"))
    months = _months(snaps)
    keys = snapshot_keys(snaps)
    h = history_clicks(clicks, snaps)
    # Long generated lists are written as SQL expressions: one parse each.
    out = h.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(recency_weight("week")).alias("interval_weight"),
        F.min("week").alias("wk_min"), F.max("week").alias("wk_max"),
        distinct_weeks(F.col("week"), months).alias("weeks"),
        slot_totals(F.lit(1).cast("long"), F.col("slot"), months).alias("month_counts"),
        *[F.expr(f"count_if(daypart = {d}) AS dp{d}") for d in DAYPARTS],
        *[F.expr(f"count_if(pid = {int(v)}) AS pid{v}") for v in domains.pid],
        *[F.expr(f"count_if(param = {int(v)}) AS param{v}") for v in domains.param],
    ).withColumn("mstats", array_stats(F.col("month_counts")))
    return with_cutoff(out, snaps)


def _click_summaries(clicks: DataFrame, snaps: Snapshots, domains: Domains) -> DataFrame:
    """The same for several snapshots, from one aggregate per user and month."""
    plain = {"n": ("sum", F.lit(1).cast("long")), **mt.count_ifs("daypart", DAYPARTS, "dp"),
             **mt.count_ifs("pid", domains.pid, "pid"), **mt.count_ifs("param", domains.param, "param")}

    def recent(week, k):
        return {"interval_weight": ("sum", recency_weight(week)), "wk_min": ("min", week), "wk_max": ("max", week),
                "weeks": ("or", F.call_function("shiftleft", F.lit(1).cast("long"), week))}

    rows = mt.history(clicks, "click_time", snaps).select(KEY, "click_time", "pid", "param", daypart("click_time").alias("daypart"))
    monthly = mt.by_month(rows, "click_time", _months(snaps), plain, recent)
    out = mt.for_cutoffs(monthly, snaps, mt.hows(plain), mt.hows(recent(F.lit(0), 1)), "n", "month_counts")
    return out.withColumn("weeks", F.bit_count("weeks").cast("long"))


def _click_columns(domains: Domains, as_written: bool = False) -> dict:
    n = F.col("n")
    st = F.col("mstats")
    cols = {"interval_weight": F.col("interval_weight")}
    for v in domains.pid:
        cols[f"pid_{v}"] = F.expr(f"pid{v} / (n + 1.0D)")
    for v in domains.param:
        cols[f"param_{v}"] = F.expr(f"param{v} / (n + 1.0D)")
    for d in DAYPARTS:
        cols[f"click_hour_0{d}"] = F.col(f"dp{d}")
    for d in DAYPARTS:
        cols[f"per_hour_click0{d}"] = F.expr(f"dp{d} / n")
    cols["click_month_max"] = st["max"]
    cols["click_month_min"] = st["min"]
    cols["click_month_mean"] = st["mean"]
    cols["click_month_median"] = st["median"]
    cols["click_month_std"] = st["std"]
    cols["click_month_count"] = st["count"]
    cols["click_month_sum"] = st["sum"]
    gap = cadence(F.col("wk_min"), F.col("wk_max"), F.col("weeks"), CADENCE_HORIZON, as_written)
    cols["last_click_interval"] = F.col("wk_min").cast("int")
    cols["per_click_interval"] = F.lit(CADENCE_HORIZON)
    cols["per_interval"] = gap
    cols["exceed_interval"] = gap - F.col("wk_min")
    return cols


def click_feature_names(domains: Domains = DEFAULT_DOMAINS) -> list[str]:
    return (["interval_weight"] + [f"pid_{v}" for v in domains.pid] + [f"param_{v}" for v in domains.param]
            + [f"click_hour_0{d}" for d in DAYPARTS] + [f"per_hour_click0{d}" for d in DAYPARTS]
            + [f"click_month_{s}" for s in ("max", "min", "mean", "median", "std", "count", "sum")]
            + ["last_click_interval", "per_click_interval", "per_interval", "exceed_interval"])


def click_features(clicks: DataFrame, snaps: Snapshots, domains: Domains = DEFAULT_DOMAINS) -> DataFrame:
    """The click block: recency weight, smoothed page and parameter shares,
    daypart counts and shares, monthly click statistics and click cadence."""
    return click_block(clicks, snaps, click_feature_names(domains), domains)


def click_block(clicks: DataFrame, snaps: Snapshots, names: Sequence[str], domains: Domains = DEFAULT_DOMAINS,
                as_written: bool = False) -> DataFrame:
    """A projection of the click block; ``as_written`` selects the older gap formula."""
    s = click_summary(clicks, snaps, domains)
    cols = _click_columns(domains, as_written)
    return s.select(*KEYS, *[cols[c].alias(c) for c in names])


# ---------------------------------------------------------------- orders

def history_orders(orders: DataFrame, snaps: Snapshots) -> DataFrame:
    months = _months(snaps)
    keys, cut = snapshot_keys(snaps), cutoff_expr(snaps)
    hist = tag_history(orders.where(F.col(KEY).isNotNull()), "buy_time", snaps, is_date=True)
    price = decode_or_zero("price")
    discount = decode_or_zero("discount")
    week = age_weeks(age_days("buy_time", cut))
    return hist.select(*keys, month_slot("buy_time", months, cut).alias("slot"),
                       discount.alias("discount"), net_payment(price, F.col("qty"), discount).alias("pay"),
                       recency_weight(week).alias("weight"))


def order_summary(orders: DataFrame, snaps: Snapshots) -> DataFrame:
    if mt.shareable(snaps):
        return _order_summaries(orders, snaps).withColumn("mstats", array_stats("month_pay"))
    keys, months = snapshot_keys(snaps), _months(snaps)
    out = history_orders(orders, snaps).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("buy_weight"),
        F.sum(F.col("weight") * F.col("pay")).alias("real_buy_weight"),
        F.sum("pay").alias("real_pay"), F.sum("discount").alias("discount"),
        slot_totals(F.coalesce(F.col("pay"), F.lit(0).cast("long")), F.col("slot"), months).alias("month_pay"),
    ).withColumn("mstats", array_stats(F.col("month_pay")))
    return with_cutoff(out, snaps)


def _order_summaries(orders: DataFrame, snaps: Snapshots) -> DataFrame:
    """The same for several snapshots, from one aggregate per user and month."""
    pay = F.col("pay")
    plain = {"n": ("sum", F.lit(1).cast("long")), "real_pay": ("sum", pay), "discount": ("sum", F.col("discount")),
             "paid": ("sum", F.coalesce(pay, F.lit(0).cast("long")))}

    def recent(week, k):
        return {"buy_weight": ("sum", recency_weight(week)), "real_buy_weight": ("sum", recency_weight(week) * pay)}

    discount = decode_or_zero("discount")
    rows = mt.history(orders, "buy_time", snaps, is_date=True).select(
        KEY, "buy_time", discount.alias("discount"), net_payment(decode_or_zero("price"), F.col("qty"), discount).alias("pay"))
    monthly = mt.by_month(rows, "buy_time", _months(snaps), plain, recent)
    return mt.for_cutoffs(monthly, snaps, mt.hows(plain), mt.hows(recent(F.lit(0), 1)), "paid", "month_pay")


def _order_columns(as_written: bool = False) -> dict:
    d = F.col("discount")
    paid = F.col("real_pay")
    st = F.col("mstats")
    if as_written:
        ratio = F.coalesce(F.try_divide(d, d), F.lit(0.0)) + F.when(d != 0, paid).otherwise(F.lit(0))
    else:
        ratio = F.coalesce(F.try_divide(d.cast("double"), (d + paid).cast("double")), F.lit(0.0))
    return {
        "buy_weight": F.col("buy_weight"),
        "real_buy_weight": F.col("real_buy_weight"),
        "real_pay": paid,
        "discount_ratio": ratio.cast("double"),
        "real_pay_min": st["min"],
        "real_pay_max": st["max"],
        "real_pay_mean": st["mean"],
        "real_pay_std": st["std"],
        "real_pay_median": st["median"],
        "real_pay_count": st["count"],
    }


ORDER_FEATURES = ["buy_weight", "real_buy_weight", "real_pay", "discount_ratio", "real_pay_min",
                  "real_pay_max", "real_pay_mean", "real_pay_std", "real_pay_median", "real_pay_count"]


def order_block(orders: DataFrame, snaps: Snapshots, names: Sequence[str] = ORDER_FEATURES,
                as_written: bool = False) -> DataFrame:
    s = order_summary(orders, snaps)
    cols = _order_columns(as_written)
    return s.select(*KEYS, *[cols[c].alias(c) for c in names])


def order_features(orders: DataFrame, snaps: Snapshots) -> DataFrame:
    """The purchase block: recency-weighted count and spend, total net payment,
    discount ratio and monthly spend statistics."""
    return order_block(orders, snaps)


# ---------------------------------------------------------------- labels and tables

def target_labels(loan_sums: DataFrame) -> DataFrame:
    """The training label per borrower: the stored (masked) monthly loan total."""
    return loan_sums.select(KEY, F.col("loan_sum").alias("label"))


def next_month_labels(loans: DataFrame, snaps: Snapshots) -> DataFrame:
    """Masked total of decoded loans in the month starting at each cutoff.

    Gives every snapshot of a back-test a label computed from the loan log.
    """
    snaps = as_snapshots(snaps)
    t = F.col("loan_time")
    amount = decode_amount("loan_amount")
    months = F.array(*[F.lit(s.cutoff) for s in snaps])
    ev = (loans.where(F.col(KEY).isNotNull() & (t >= ts_literal(snaps[0].cutoff))
                      & (t < ts_literal(snaps[-1].next().cutoff)))
          .select(KEY, month_start("loan_time").alias(CUTOFF), amount.alias("amount"))
          .where(F.col("amount").isNotNull() & F.array_contains(months, F.col(CUTOFF))))
    return ev.groupBy(CUTOFF, KEY).agg(mask_amount(F.sum("amount")).alias("label"))


def feature_blocks(tables, snaps: Snapshots, domains: Domains = DEFAULT_DOMAINS) -> list[DataFrame]:
    return [
        loan_features(tables.loans, tables.users, snaps),
        loan_window_features(tables.loans, snaps),
        click_features(tables.clicks, snaps, domains),
        order_features(tables.orders, snaps),
    ]


def feature_table(tables, snaps: Snapshots, domains: Domains = DEFAULT_DOMAINS) -> DataFrame:
    """Every registered user at every cutoff with all feature blocks; gaps stay null."""
    keys = snapshot_keys(snaps)
    spine = user_features(tables.users, snaps, domains.sex)
    blocks = feature_blocks(tables, snaps, domains)
    if keys == [KEY]:
        blocks = [b.drop(CUTOFF) for b in blocks]
    return attach_features(spine, blocks, keys)


def training_table(tables, snap: Snapshot = Snapshot(TRAIN_CUTOFF), domains: Domains = DEFAULT_DOMAINS) -> DataFrame:
    """Every registered user with user, loan, look-back band, click and
    purchase features as of the training cutoff, and the masked label (null
    for users without a label row)."""
    feats = feature_table(tables, snap, domains).drop(CUTOFF)
    return feats.join(target_labels(tables.loan_sums), KEY, "left")


def scoring_table(tables, snap: Snapshot = Snapshot(SCORE_CUTOFF), domains: Domains = DEFAULT_DOMAINS) -> DataFrame:
    """The same feature columns one month later, with no label."""
    return feature_table(tables, snap, domains).drop(CUTOFF)


def covered_cutoffs(tables, least: float = 0.05) -> list[dt.date]:
    """The cutoffs after each month that the logs cover.

    A month counts with at least ``least`` of the rows of the fullest one, so stray rows of other years open no snapshot.
    """
    times = [(tables.loans, "loan_time"), (tables.clicks, "click_time"), (tables.orders, "buy_time")]
    logs = [t.groupBy(F.add_months(month_start(c), 1).alias(CUTOFF)).agg(F.count("*").alias("n")) for t, c in times]
    rows = logs[0].union(logs[1]).union(logs[2]).dropna().groupBy(CUTOFF).agg(F.sum("n").alias("n")).collect()
    return sorted(r[CUTOFF] for r in rows if r["n"] >= least * max(x["n"] for x in rows))


def backtest_snapshots(tables, snaps: Sequence[Snapshot], domains: Domains = DEFAULT_DOMAINS,
                       totals_month=TRAIN_CUTOFF) -> DataFrame:
    """Feature rows for every user at every cutoff plus the next-month label.

    The label of ``totals_month`` is the lender's own total, earlier ones are the
    masked total of that month's decoded loans; users without either have 0.
    Later months aren't over yet, so their label is null.

    One scan per log serves all cutoffs. Loans, clicks and purchases are aggregated once per
    user and month, and each cutoff adds up the months before it.
    """
    feats = feature_table(tables, snaps, domains)
    month = F.lit(totals_month)
    logged = next_month_labels(tables.loans, snaps).where(F.col(CUTOFF) < month)
    totals = target_labels(tables.loan_sums).select(month.alias(CUTOFF), KEY, "label")
    return (feats.join(logged.unionByName(totals), KEYS, "left")
            .withColumn("label", F.when(F.col(CUTOFF) <= month, F.coalesce(F.col("label"), F.lit(0.0)))))


# ---------------------------------------------------------------- monthly activity

def user_monthly_activity(tables, snap: Snapshot) -> DataFrame:
    """Per user and history month: loans, decoded loan amount, clicks,
    purchase lines and net payment; absent activity is 0."""
    zero = F.lit(0).cast("long")
    loans = tag_history(tables.loans.where(F.col(KEY).isNotNull()), "loan_time", snap)
    loans = loans.select(KEY, month_start("loan_time").alias("month"),
                         decode_amount("loan_amount").alias("amount")).where(F.col("amount").isNotNull())
    loans = loans.select(KEY, "month", F.lit(1).cast("long").alias("loans"), F.col("amount").alias("loan_amount"),
                         zero.alias("clicks"), zero.alias("order_lines"), zero.alias("real_pay"))
    clicks = tag_history(tables.clicks.where(F.col(KEY).isNotNull()), "click_time", snap).select(
        KEY, month_start("click_time").alias("month"), zero.alias("loans"), zero.alias("loan_amount"),
        F.lit(1).cast("long").alias("clicks"), zero.alias("order_lines"), zero.alias("real_pay"))
    od = tag_history(tables.orders.where(F.col(KEY).isNotNull()), "buy_time", snap, is_date=True)
    price, disc = decode_or_zero("price"), decode_or_zero("discount")
    orders = od.select(KEY, month_start("buy_time").alias("month"), zero.alias("loans"), zero.alias("loan_amount"),
                       zero.alias("clicks"), F.lit(1).cast("long").alias("order_lines"),
                       F.coalesce(net_payment(price, F.col("qty"), disc), zero).alias("real_pay"))
    return (loans.unionByName(clicks).unionByName(orders)
            .groupBy(KEY, "month")
            .agg(*[F.sum(c).alias(c) for c in ("loans", "loan_amount", "clicks", "order_lines", "real_pay")]))


def learn_domains(tables, snap: Snapshot = Snapshot(TRAIN_CUTOFF)) -> DataFrame:
    """Value lists of open category codes with their row counts: ``sex`` from
    the register, ``pid`` and ``param`` from the training history clicks."""
    sex = (tables.users.where(F.col("sex").isNotNull()).groupBy(F.col("sex").alias("value")).count()
           .select(F.lit("sex").alias("domain"), "value", F.col("count").alias("rows")))
    hist = tag_history(tables.clicks.where(F.col(KEY).isNotNull()), "click_time", snap)
    codes = hist.select(F.explode(F.array(
        F.struct(F.lit("pid").alias("domain"), F.col("pid").alias("value")),
        F.struct(F.lit("param").alias("domain"), F.col("param").alias("value")))).alias("c")).select("c.*")
    codes = (codes.where(F.col("value").isNotNull()).groupBy("domain", "value").count()
             .withColumnRenamed("count", "rows"))
    return sex.unionByName(codes)


def domains_from_table(domain_rows: DataFrame) -> Domains:
    """The known codes and those of a learned domain table (a few dozen: each becomes a column)."""
    by = {name: set(getattr(DEFAULT_DOMAINS, name)) for name in ("sex", "pid", "param")}
    for r in domain_rows.select("domain", "value").collect():
        by[r["domain"]].add(r["value"])
    return Domains(**{name: tuple(sorted(values)) for name, values in by.items()})
