"""Profiling and reconciliation reports over the source tables.

Each report returns the table behind a chart or a printout of an exploratory
analysis: column profiles, frequency tables, histograms, densities, sorted
curves, coverage and reconciliation checks.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendsight.functions.scalar import decode_amount, month_start
from lendsight.operators.distribution import histogram
from lendsight.operators.ranking import exact_quantiles
from lendsight.sources.schemas import TIME_COLUMNS
from lendsight.snapshot import ts_literal

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
QUARTILES = (0.25, 0.5, 0.75)


def _is_numeric(dtype) -> bool:
    return isinstance(dtype, NUMERIC)


def _present(c: str, dtype) -> F.Column:
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def _table_stats(name: str, df: DataFrame, approx: bool) -> DataFrame:
    """One pass over a table: row count and per-column counts and moments, as long rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        ok = _present(f.name, f.dataType)
        aggs.append(F.count_if(ok).alias(f"{f.name}__nn"))
        if _is_numeric(f.dataType):
            v = F.when(ok, F.col(f.name).cast("double"))
            aggs += [F.avg(v).alias(f"{f.name}__mean"), F.stddev_samp(v).alias(f"{f.name}__std"),
                     F.min(v).alias(f"{f.name}__min"), F.max(v).alias(f"{f.name}__max")]
            if approx:
                aggs.append(F.percentile_approx(v, list(QUARTILES), 10000).alias(f"{f.name}__q"))
    wide = df.agg(*aggs)
    entries = []
    for f in df.schema.fields:
        num = _is_numeric(f.dataType)

        def stat(s, _f=f, _num=num):
            return F.col(f"{_f.name}__{s}") if _num else F.lit(None).cast("double")

        qs = ([F.element_at(F.col(f"{f.name}__q"), i + 1) for i in range(3)] if (approx and num)
              else [F.lit(None).cast("double")] * 3)
        entries.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("rows"),
            F.col(f"{f.name}__nn").alias("non_null"), stat("mean").alias("mean"), stat("std").alias("std"),
            stat("min").alias("min"), qs[0].alias("q25"), qs[1].alias("q50"), qs[2].alias("q75"),
            stat("max").alias("max")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def profile_columns(tables: dict, approx: bool = False) -> DataFrame:
    """Per table and column: type, rows, non-missing values and, for numbers,
    mean, sample deviation, min, quartiles and max.

    Exact quartiles come from the bucketed rank computation over all numeric
    columns at once (one long table of ``(table, column, value)``); with
    ``approx=True`` they come from ``percentile_approx`` in the same single
    pass that computes the moments.
    """
    stats = None
    longs = []
    for name, df in tables.items():
        s = _table_stats(name, df, approx)
        stats = s if stats is None else stats.unionByName(s)
        if not approx:
            entries = [F.struct(F.lit(f.name).alias("column_name"),
                                F.when(_present(f.name, f.dataType), F.col(f.name).cast("double")).alias("value"))
                       for f in df.schema.fields if _is_numeric(f.dataType)]
            if entries:
                longs.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))
                             .where(F.col("value").isNotNull()))
    if approx or not longs:
        return stats
    long = longs[0]
    for extra in longs[1:]:
        long = long.unionByName(extra)
    q = exact_quantiles(long, "value", QUARTILES, ["table_name", "column_name"], ["q25", "q50", "q75"])
    cols = stats.columns
    return (stats.drop("q25", "q50", "q75").join(q, ["table_name", "column_name"], "left").select(*cols))


def activity_summary(tables: dict) -> DataFrame:
    """Per log: rows, distinct users and rows per user."""
    out = None
    for name, df in tables.items():
        users = df.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.count(F.lit(1)).alias("c"))
        per = users.agg(F.count(F.lit(1)).alias("users"), F.sum("c").alias("with_uid"))
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        r = rows.select(F.lit(name).alias("table_name"), "rows",
                        per.select("users").scalar().alias("users"),
                        F.try_divide(F.coalesce(per.select("with_uid").scalar(), F.lit(0)).cast("double"),
                                     per.select("users").scalar().cast("double")).alias("rows_per_user"))
        out = r if out is None else out.unionByName(r)
    return out


def _month_users(tables: dict) -> DataFrame:
    out = None
    for name, df in tables.items():
        ts = TIME_COLUMNS[name]
        m = (df.where(F.col("uid").isNotNull() & F.col(ts).isNotNull())
             .select(F.lit(name).alias("table_name"), month_start(ts).alias("month"), "uid"))
        out = m if out is None else out.unionByName(m)
    return out


def monthly_active_users(tables: dict) -> DataFrame:
    """Distinct active users per log and calendar month (any year)."""
    pairs = _month_users(tables).distinct()
    return pairs.groupBy("table_name", "month").agg(F.count(F.lit(1)).alias("users"))


def approx_monthly_active_users(tables: dict, lg_k: int = 14) -> DataFrame:
    """Like :func:`monthly_active_users`, from mergeable HLL sketches in one pass.

    With ``lg_k = 14`` the relative standard error is about 0.8%; small months
    are counted in the sketch's exact list mode.
    """
    return (_month_users(tables).groupBy("table_name", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_k)).alias("users")))


def duplicate_rows_report(tables: dict) -> DataFrame:
    """Per log: rows, distinct rows (null equals null, NaN equals NaN) and repeats."""
    out = None
    for name, df in tables.items():
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("d"))
        r = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", distinct.select("d").scalar().alias("distinct_rows"))
        r = r.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        out = r if out is None else out.unionByName(r)
    return out


def orphan_event_users(users: DataFrame, tables: dict) -> DataFrame:
    """Per log: rows and distinct users whose uid is not in the register, and null-uid rows."""
    known = users.select("uid").where(F.col("uid").isNotNull())
    out = None
    for name, df in tables.items():
        # Rows per uid first: a very frequent uid reaches the join as one row.
        per_uid = df.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.count(F.lit(1)).alias("c"))
        per = per_uid.join(known, "uid", "left_anti").agg(
            F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("c"), F.lit(0)).alias("rows"))
        r = df.agg(F.count_if(F.col("uid").isNull()).alias("null_uid_rows")).select(
            F.lit(name).alias("table_name"), per.select("rows").scalar().cast("long").alias("orphan_rows"),
            per.select("users").scalar().alias("orphan_users"), "null_uid_rows")
        out = r if out is None else out.unionByName(r)
    return out


def borrower_funnel(loans: DataFrame, clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month: clickers, buyers, borrowers, and clickers and buyers who also borrowed."""
    def flags(df, ts, which):
        return (df.where(F.col("uid").isNotNull() & F.col(ts).isNotNull())
                .select(month_start(ts).alias("month"), "uid",
                        *[F.lit(1 if w == which else 0).alias(w) for w in ("c", "b", "l")]))
    ev = flags(clicks, "click_time", "c").unionByName(flags(orders, "buy_time", "b")).unionByName(
        flags(loans, "loan_time", "l"))
    per_user = ev.groupBy("month", "uid").agg(F.max("c").alias("c"), F.max("b").alias("b"), F.max("l").alias("l"))
    return per_user.groupBy("month").agg(
        F.sum("c").cast("long").alias("clickers"), F.sum("b").cast("long").alias("buyers"),
        F.sum("l").cast("long").alias("borrowers"), F.sum(F.col("c") * F.col("l")).cast("long").alias("clickers_borrowing"),
        F.sum(F.col("b") * F.col("l")).cast("long").alias("buyers_borrowing"))


def label_coverage(users: DataFrame, loan_sums: DataFrame) -> DataFrame:
    """The label over all registered users: 0.0 without a label row, with a flag."""
    lab = loan_sums.select("uid", F.col("loan_sum").alias("_l"), F.lit(1).alias("_has"))
    return (users.select("uid").join(lab, "uid", "left")
            .select("uid", F.coalesce(F.col("_l"), F.lit(0.0)).alias("loan_sum"),
                    F.coalesce(F.col("_has"), F.lit(0)).alias("has_label")))


def over_limit_counts(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Per calendar month: borrowers whose total reached their decoded limit (exceed 1) and the rest."""
    ok = loans.select("uid", "loan_time", decode_amount("loan_amount").alias("a")).where(
        F.col("uid").isNotNull() & F.col("loan_time").isNotNull() & F.col("a").isNotNull())
    totals = ok.groupBy(month_start("loan_time").alias("month"), "uid").agg(F.sum("a").alias("total"))
    lim = users.select("uid", decode_amount("limit").alias("lim"))
    flagged = totals.join(lim, "uid", "left").select(
        "month", F.coalesce((F.col("total") >= F.col("lim")).cast("int"), F.lit(0)).alias("exceed"))
    return flagged.groupBy("month", "exceed").agg(F.count(F.lit(1)).alias("borrowers"))


def _month_loans(loans: DataFrame, month: dt.date, base: float = 5) -> DataFrame:
    nxt = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    t = F.col("loan_time")
    return loans.where(F.col("uid").isNotNull() & (t >= ts_literal(month)) & (t < ts_literal(nxt)))


def reconcile_month(loans: DataFrame, loan_sums: DataFrame, month: dt.date = dt.date(2016, 11, 1),
                    decode: bool = True) -> DataFrame:
    """Loans of one month per user against the monthly total: ``uid``,
    ``loan_total``, ``loan_sum``, ``diff`` (null when a side is missing).

    With ``decode=True`` both sides are decoded amounts; with ``decode=False``
    the stored masked values are summed and compared as they are.
    """
    value = decode_amount("loan_amount") if decode else F.when(~F.isnan("loan_amount"), F.col("loan_amount"))
    total = decode_amount("loan_sum") if decode else F.col("loan_sum")
    detail = (_month_loans(loans, month).select("uid", value.alias("a"))
              .where(F.col("a").isNotNull()).groupBy("uid").agg(F.sum("a").alias("loan_total")))
    summary = loan_sums.where(F.col("month") == month.month).select("uid", total.alias("loan_sum"))
    return (detail.join(summary, "uid", "full")
            .select("uid", "loan_total", "loan_sum", (F.col("loan_sum") - F.col("loan_total")).alias("diff")))


def reconciliation_differences(loans: DataFrame, loan_sums: DataFrame, month: dt.date = dt.date(2016, 11, 1),
                               bins: int = 10) -> DataFrame:
    """Histograms of monthly total minus logged loans per borrower, once on the
    stored masked values and once decoded; only decoded amounts add up."""
    logged = (_month_loans(loans, month).select("uid", "loan_amount", decode_amount("loan_amount").alias("a"))
              .where(F.col("a").isNotNull()).groupBy("uid")
              .agg(F.sum("loan_amount").alias("masked"), F.sum("a").alias("decoded")))
    totals = loan_sums.where(F.col("month") == month.month).select(
        "uid", "loan_sum", decode_amount("loan_sum").alias("total")).where(F.col("total").isNotNull())
    diffs = logged.join(totals, "uid").select(
        (F.col("loan_sum") - F.col("masked")).alias("masked"), (F.col("total") - F.col("decoded")).alias("decoded"))
    masked, decoded = (histogram(diffs, unit, bins).select(F.lit(unit).alias("unit"), "*")
                       for unit in ("masked", "decoded"))
    return masked.unionByName(decoded)


def mask_base_search(loans: DataFrame, loan_sums: DataFrame, bases: Sequence[int] = tuple(range(2, 11)),
                     month: dt.date = dt.date(2016, 11, 1)) -> DataFrame:
    """Rank candidate masking bases by the share of borrowers whose decoded loans
    add up exactly to their decoded monthly total (rank 1 is best)."""
    spark = loans.sparkSession
    base_arr = F.array(*[F.lit(int(b)) for b in bases])
    detail = (_month_loans(loans, month).select("uid", F.explode(base_arr).alias("base"), "loan_amount")
              .select("uid", "base", decode_amount("loan_amount", F.col("base")).alias("a"))
              # A wrong base can decode to amounts near the largest long, whose sum no long holds.
              .where(F.col("a").isNotNull()).groupBy("base", "uid").agg(F.sum(F.col("a").cast("decimal(20,0)")).alias("total")))
    labels = (loan_sums.select("uid", F.explode(base_arr).alias("base"), "loan_sum")
              .select("uid", "base", decode_amount("loan_sum", F.col("base")).alias("lab"))
              .where(F.col("lab").isNotNull()))
    errs = (detail.join(labels, ["base", "uid"])
            .groupBy("base").agg(F.count(F.lit(1)).alias("users"),
                                 F.count_if(F.col("lab") == F.col("total")).alias("exact_users"),
                                 F.avg(F.abs(F.col("lab") - F.col("total")).cast("double")).alias("mean_abs_diff")))
    spine = spark.createDataFrame([(int(b),) for b in bases], "base int")
    w = Window.orderBy(F.try_divide("exact_users", "users").desc_nulls_last(), F.col("base"))
    return (spine.join(F.broadcast(errs), "base", "left").na.fill(0, ["users", "exact_users"])
            .select("base", "users", "exact_users", "mean_abs_diff").withColumn("rank", F.row_number().over(w)))
