"""Reports on lending: limits, the pages before a loan, and the repayments to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsight.functions.scalar import decode_amount
from lendsight.operators.ranking import rank_ranges


def credit_limit_distribution(users: DataFrame) -> DataFrame:
    """Users per decoded credit limit with their share and the running total;
    ``masked_limit`` is the smallest stored value behind a limit."""
    limits = users.select(F.col("limit"), decode_amount("limit").alias("credit_limit")).where(
        F.col("credit_limit").isNotNull())
    ranks = rank_ranges(limits, "credit_limit")
    masked = limits.groupBy("credit_limit").agg(F.min("limit").alias("masked_limit"))
    return ranks.join(masked, "credit_limit").select(
        "credit_limit", "masked_limit", F.col("cnt").alias("users"), (F.col("cnt") / F.col("n")).alias("share"),
        F.col("last").alias("users_up_to"))


def loans_by_last_page(loans: DataFrame, clicks: DataFrame) -> DataFrame:
    """Loans, borrowers and decoded amount per page that the borrower viewed last
    at or before the loan (null: none); the smallest code of simultaneous views.

    Events are matched per user and day, so a very active user is spread over
    many tasks. Only the last page of each day is carried on to later days.
    """
    views = clicks.where(F.col("uid").isNotNull() & F.col("pid").isNotNull()).select(
        "uid", F.col("click_time").alias("t"), "pid", F.lit(0).cast("long").alias("loans"),
        F.lit(0).cast("long").alias("amount"))
    taken = loans.select("uid", F.col("loan_time").alias("t"), F.lit(None).cast("int").alias("pid"),
                         F.lit(1).cast("long").alias("loans"), decode_amount("loan_amount").alias("amount")).where(
        F.col("uid").isNotNull() & F.col("t").isNotNull() & F.col("amount").isNotNull())
    day = F.col("t").cast("date").alias("day")
    events = views.unionByName(taken).groupBy("uid", day, "t").agg(
        F.min("pid").alias("pid"), F.sum("loans").alias("loans"), F.sum("amount").alias("amount"))
    days = events.groupBy("uid", "day").agg(
        F.max_by("pid", F.when(F.col("pid").isNotNull(), F.col("t"))).alias("closing"))
    before = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("uid", "day", F.last("closing", True).over(before).alias("carried"))
    within = Window.partitionBy("uid", "day").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = events.withColumn("pid", F.last("pid", True).over(within)).where(F.col("loans") > 0)
    per_user = (placed.join(carried, ["uid", "day"])
                .groupBy(F.coalesce("pid", "carried").alias("pid"), "uid")
                .agg(F.sum("loans").alias("loans"), F.sum("amount").alias("amount")))
    return per_user.groupBy("pid").agg(
        F.sum("loans").alias("loans"), F.count(F.lit(1)).alias("borrowers"), F.sum("amount").alias("loan_amount"))


def _month_number(c) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def repayment_calendar(loans: DataFrame) -> DataFrame:
    """Per calendar month: amount lent, instalments due, borrowers owing one, and the balance left.

    A loan is repaid in ``plannum`` equal parts from the month after it. Instalments
    are laid out per start month and plan, not per loan. Borrowers are counted where
    a stretch of months in which they owe begins and ends, whatever its length.
    """
    usable = loans.select("uid", "loan_time", "plannum", decode_amount("loan_amount").alias("amount")).where(
        F.col("uid").isNotNull() & F.col("loan_time").isNotNull() & (F.col("plannum") > 0)
        & F.col("amount").isNotNull()).withColumn("m", _month_number("loan_time"))

    plans = usable.groupBy("m", "plannum").agg(F.sum("amount").alias("amount"))
    zero = F.lit(0.0)
    lent = plans.select("m", F.col("amount").alias("lent"), zero.alias("due"))
    due = plans.select(F.explode(F.sequence(F.col("m") + 1, F.col("m") + F.col("plannum"))).alias("m"),
                       F.lit(0).cast("long").alias("lent"), (F.col("amount") / F.col("plannum")).alias("due"))
    money = lent.unionByName(due).groupBy("m").agg(F.sum("lent").alias("lent"), F.sum("due").alias("due"))

    ends = usable.groupBy("uid", "m").agg(F.max(F.col("m") + F.col("plannum")).alias("end"))
    earlier = Window.partitionBy("uid").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (ends.withColumn("start", F.greatest(F.col("m"), F.max("end").over(earlier)) + 1)
                 .where(F.col("start") <= F.col("end")))
    changes = (stretches.select(F.explode(F.array(
        F.struct(F.col("start").alias("m"), F.lit(1).alias("change")),
        F.struct((F.col("end") + 1).alias("m"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
        .groupBy("m").agg(F.sum("change").alias("change")))

    # One row per calendar month from here on.
    to_date = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    span = money.agg(F.min("m").alias("a"), F.max("m").alias("b")).where(F.col("a").isNotNull())
    months = span.select(F.explode(F.sequence("a", "b")).alias("m"))
    table = months.join(money, "m", "left").join(changes, "m", "left").na.fill(0)
    balance = F.sum("lent").over(to_date) - F.sum("due").over(to_date)
    return table.select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
        "lent", F.round("due", 2).alias("due"), F.sum("change").over(to_date).alias("borrowers_due"),
        (F.round(balance, 2) + 0.0).alias("outstanding"))
