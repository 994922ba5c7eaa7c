"""Row-level transforms and joins on the entity key."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_missing(df: DataFrame, cols: Iterable[str] | None = None, value=0) -> DataFrame:
    """Replace nulls (and NaN in floating columns) in ``cols`` with ``value``."""
    cols = list(cols) if cols is not None else None
    return df.na.fill(value, cols) if cols is not None else df.na.fill(value)


def one_hot(col, values: Sequence, prefix: str | None = None) -> list[Column]:
    """One 0/1 column per listed value, named ``{prefix}_{value}``; no level is dropped.

    A null or unlisted value gives 0 in every column. Values are passed in,
    never discovered, so building the plan starts no job and training and
    scoring tables get the same columns.
    """
    c = F.col(col) if isinstance(col, str) else col
    name = prefix or (col if isinstance(col, str) else "value")
    return [F.coalesce(c.eqNullSafe(F.lit(v)).cast("int"), F.lit(0)).alias(f"{name}_{v}") for v in values]


def outliers(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Rows whose ``col`` is strictly above ``threshold``; null and NaN never qualify."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~F.isnan(c) & (c > F.lit(threshold)))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct non-null values of a column (an entity list or a category domain)."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def lookup(facts: DataFrame, dim: DataFrame, cols: Sequence[str], key: str | Sequence[str] = "uid") -> DataFrame:
    """Add dimension attributes to fact or aggregate rows with a left join.

    No broadcast hint: with adaptive execution Spark broadcasts the dimension
    only when its measured size is below the broadcast threshold, and shuffles
    both sides otherwise, so the plan stays valid as the register grows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return facts.join(dim.select(*keys, *cols), keys, "left")


def attach_features(spine: DataFrame, blocks: Sequence[DataFrame], key: str | Sequence[str] = "uid") -> DataFrame:
    """Left-join feature blocks onto an entity list, keeping every entity.

    Raises if two blocks share a column name, which would otherwise produce
    ambiguous or silently duplicated features. A block goes through the joins as one
    struct, so that no join copies hundreds of columns one by one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    seen = set(spine.columns)
    out = spine
    packed = []
    for i, block in enumerate(blocks):
        extra = [c for c in block.columns if c not in keys]
        dup = seen.intersection(extra)
        if dup:
            raise ValueError(f"duplicate feature columns: {sorted(dup)}")
        seen.update(extra)
        if extra:
            packed.append(f"_block{i}")
            block = block.select(*keys, F.struct(*extra).alias(packed[-1]))
        out = out.join(block, keys, "left")
    return out.select(*spine.columns, *(f"{name}.*" for name in packed))


def split_by_checks(df: DataFrame, checks: Sequence[tuple[str, Column]], reason_col: str = "reason"):
    """Split rows into accepted rows and rejected rows with the first failed check.

    ``checks`` are ``(reason, failed)`` pairs in priority order; a check whose
    condition evaluates to null counts as passed. Returns ``(accepted,
    rejected)``; together they hold every input row exactly once.
    """
    reason = F.coalesce(*[F.when(bad, F.lit(name)) for name, bad in checks], F.lit(None).cast("string"))
    tagged = df.withColumn(reason_col, reason)
    accepted = tagged.where(F.col(reason_col).isNull()).drop(reason_col)
    rejected = tagged.where(F.col(reason_col).isNotNull())
    return accepted, rejected
