"""Monthly aggregates per user that any number of snapshots can share.

A snapshot looks back on whole months, so most features add up over months: counts, amounts,
shares. Only recency depends on the cutoff, and an event of a given month can be seen from
just ``months`` cutoffs. ``by_month`` therefore aggregates each event once, with one set of
recency measures for each of these distances; ``for_cutoffs`` adds up the months behind each
cutoff. No event is copied, and stored months can serve later cutoffs.
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.functions.scalar import age_days, age_weeks, month_start
from lendsight.operators.aggregates import slot_totals
from lendsight.snapshot import CUTOFF, Snapshots, as_snapshots, ts_literal

#: How aggregates of several months become one.
MERGE = {"sum": F.sum, "min": F.min, "max": F.max, "or": F.bit_or}

Measures = Mapping[str, tuple[str, Column]]


def shareable(snaps: Snapshots) -> bool:
    """Whether there are several snapshots, whose histories have few enough weeks for a 63-bit set."""
    snaps = as_snapshots(snaps)
    return len(snaps) > 1 and (31 * snaps[0].months + 3) // 7 < 63


def history(events: DataFrame, ts: str, snaps: Snapshots, is_date: bool = False, key: str = "uid") -> DataFrame:
    """Events with a key that at least one snapshot looks back on; the bounds reach the scan."""
    snaps = as_snapshots(snaps)
    lo, hi = min(s.start for s in snaps), snaps[-1].cutoff
    bound = F.lit if is_date else ts_literal
    return events.where(F.col(key).isNotNull() & (F.col(ts) >= bound(lo)) & (F.col(ts) < bound(hi)))


def by_month(events: DataFrame, ts: str, months: int, plain: Measures, recent: Callable[[Column, int], Measures],
             key: str = "uid") -> DataFrame:
    """One row per user and month.

    ``plain`` names measures as ``(how to merge, value)``, with ``how`` from ``MERGE``; so does ``recent`` for an event's age in weeks
    as seen from the cutoff ``k`` months after the start of its month. Their results are in
    the array ``recent``, nearest cutoff first.
    """
    weeks = [f"_week{k}" for k in range(1, months + 1)]
    rows = events.withColumn("month", month_start(ts)).withColumn("_next", F.add_months("month", 1))
    rows = rows.withColumn("_days", age_days(ts, "_next"))
    # Later cutoffs are whole days after the next month's start, so one difference of times serves them all.
    rows = rows.withColumns({w: age_weeks(F.col("_days") + (F.datediff(F.add_months("month", k), "_next") if k > 1 else F.lit(0)))
                             for k, w in enumerate(weeks, 1)})

    def totals(measures: Measures) -> list[Column]:
        return [MERGE[how](value).alias(name) for name, (how, value) in measures.items()]

    sets = [F.struct(*totals(recent(F.col(w), k))) for k, w in enumerate(weeks, 1)]
    return rows.groupBy(key, "month").agg(*totals(plain), F.array(*sets).alias("recent"))


def for_cutoffs(monthly: DataFrame, snaps: Snapshots, merge: Mapping[str, str], recent: Mapping[str, str],
                total: str, totals_name: str, key: str = "uid") -> DataFrame:
    """One row per snapshot and user: the months of its history merged.

    ``merge`` and ``recent`` say how to merge each column of ``by_month``; ``totals_name`` will hold
    the monthly values of ``total``, oldest month first and null where there was no event.
    """
    snaps = as_snapshots(snaps)
    months = snaps[0].months
    seen = (monthly.select("*", F.posexplode("recent").alias("_k", "_r")).drop("recent")
            .withColumn(CUTOFF, F.add_months("month", F.col("_k") + 1)).where(F.col(CUTOFF).isin(*(s.cutoff for s in snaps))))
    return seen.groupBy(CUTOFF, key).agg(
        *(MERGE[how](name).alias(name) for name, how in merge.items()),
        *(MERGE[how](f"_r.{name}").alias(name) for name, how in recent.items()),
        slot_totals(F.col(total), F.lit(months) - F.col("_k"), months).alias(totals_name))


def hows(measures: Measures) -> dict[str, str]:
    return {name: how for name, (how, _) in measures.items()}


def count_ifs(column: str, values: Sequence[int], prefix: str) -> dict[str, tuple[str, Column]]:
    """One count per value; written as SQL, as long generated lists build faster that way."""
    return {f"{prefix}{v}": ("sum", F.expr(f"CAST({column} <=> {int(v)} AS BIGINT)")) for v in values}
