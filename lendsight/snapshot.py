"""Snapshots: the point in time a feature row describes.

A snapshot is a cutoff (midnight on the first of a month) and a look-back of
whole months. Only events in ``[cutoff - months, cutoff)`` may influence the
features of that snapshot, so the month being forecast can never leak in.

Feature blocks work on events tagged with a ``cutoff`` column. One snapshot is
a filter on literal bounds (pushed into the scan); several snapshots are the
same filter on the union of their windows followed by a bounded ``explode`` of
each event into the snapshots whose history contains it (at most ``months``
of them). Every later aggregate is keyed by ``(cutoff, uid)``, so training,
scoring, back-testing and feature-store refreshes share one code path and one
scan per table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Iterable, Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUTOFF = "cutoff"


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    idx = day.year * 12 + (day.month - 1) + months
    return dt.date(idx // 12, idx % 12 + 1, 1)


@dataclass(frozen=True)
class Snapshot:
    """A feature cutoff and its look-back in whole months."""

    cutoff: dt.date
    months: int = 3

    def __post_init__(self):
        object.__setattr__(self, "cutoff", _as_date(self.cutoff))
        if self.cutoff.day != 1:
            raise ValueError(f"a cutoff is the first day of a month, got {self.cutoff}")
        if self.months < 1:
            raise ValueError("a snapshot needs at least one history month")

    @property
    def start(self) -> dt.date:
        """First day of the history."""
        return add_months(self.cutoff, -self.months)

    @property
    def history_months(self) -> list[dt.date]:
        """First days of the history months, oldest first (m1, m2, ...)."""
        return [add_months(self.start, i) for i in range(self.months)]

    def next(self, months: int = 1) -> "Snapshot":
        return Snapshot(add_months(self.cutoff, months), self.months)


Snapshots = Union[Snapshot, Sequence[Snapshot]]


def as_snapshots(snaps: Snapshots) -> list[Snapshot]:
    out = [snaps] if isinstance(snaps, Snapshot) else list(snaps)
    if not out:
        raise ValueError("at least one snapshot is needed")
    if len({s.months for s in out}) != 1:
        raise ValueError("snapshots of one table must share their look-back")
    return sorted(set(out), key=lambda s: s.cutoff)


def monthly_cutoffs(first, last, months: int = 3) -> list[Snapshot]:
    """Snapshots at every month start from ``first`` to ``last`` inclusive."""
    cur, end = _as_date(first), _as_date(last)
    out = []
    while cur <= end:
        out.append(Snapshot(cur, months))
        cur = add_months(cur, 1)
    return out


def ts_literal(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-less timestamp, independent of the session time zone."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def _bound(ts: Column, day: dt.date, is_date: bool) -> Column:
    return F.lit(day) if is_date else ts_literal(day)


def tag_history(df: DataFrame, ts: str, snaps: Snapshots, is_date: bool = False) -> DataFrame:
    """Keep events inside a snapshot's history; with several snapshots, add the
    ``cutoff`` column (one row per snapshot holding the event).

    ``ts`` is compared with literals of its own type, so the filter reaches the
    Parquet scan as a pushed predicate. Events before the history start or at
    or after the cutoff never count, whatever their year.
    """
    snaps = as_snapshots(snaps)
    t = F.col(ts)
    lo = min(s.start for s in snaps)
    hi = max(s.cutoff for s in snaps)
    kept = df.where(t.isNotNull() & (t >= _bound(t, lo, is_date)) & (t < _bound(t, hi, is_date)))
    if len(snaps) == 1:
        # One snapshot: the cutoff is a constant, not a grouping column (see cutoff_expr).
        return kept
    # Cutoffs are month starts, so the snapshots holding an event are exactly
    # the month starts 1..months after the event's own month, among those asked for.
    months = snaps[0].months
    first = F.trunc(t.cast("date"), "month")
    later = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("_k")
    return (kept.select("*", later)
            .withColumn(CUTOFF, F.add_months(first, F.col("_k")))
            .where(F.col(CUTOFF).isin(*[s.cutoff for s in snaps]))
            .drop("_k"))


def cutoff_expr(snaps: Snapshots) -> Column:
    """The cutoff of tagged events: a literal for one snapshot, else the ``cutoff`` column."""
    snaps = as_snapshots(snaps)
    return F.lit(snaps[0].cutoff) if len(snaps) == 1 else F.col(CUTOFF)


def snapshot_keys(snaps: Snapshots, key: str = "uid") -> list[str]:
    """Grouping keys of per-entity aggregates.

    With one snapshot the constant cutoff is left out, so aggregates are
    partitioned by the entity key alone and later joins on it need no
    further shuffle.
    """
    return [key] if len(as_snapshots(snaps)) == 1 else [CUTOFF, key]


def with_cutoff(df: DataFrame, snaps: Snapshots, key: str = "uid") -> DataFrame:
    """Make sure a per-entity frame carries ``cutoff`` first and the key second."""
    snaps = as_snapshots(snaps)
    if CUTOFF not in df.columns:
        df = df.withColumn(CUTOFF, F.lit(snaps[0].cutoff))
    rest = [c for c in df.columns if c not in (CUTOFF, key)]
    return df.select(CUTOFF, key, *rest)


def month_slot(ts, months: int, cutoff: Column | None = None) -> Column:
    """History month of an event, 1 for the oldest (m1) up to ``months`` (the newest)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    c = F.col(CUTOFF) if cutoff is None else cutoff
    diff = (F.year(t) * 12 + F.month(t)) - (F.year(c) * 12 + F.month(c))
    return (diff + F.lit(months + 1)).cast("int")


def cutoff_values(snaps: Iterable[Snapshot]) -> list[dt.date]:
    return [s.cutoff for s in as_snapshots(list(snaps))]
