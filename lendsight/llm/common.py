"""Helpers shared by the text operators: stored intermediate tables, size-checked joins, dropping rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.session import scratch_path

#: Rows up to which a narrow table (ids and numbers) is sent to every executor: some 20 MB.
BROADCAST_ROWS = 300_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and return the stored copy.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow table for a broadcast join if it has at most ``rows`` rows; beyond that Spark shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def text_key(text: str | Column) -> Column:
    """Tells apart rows that share an id."""
    return F.xxhash64(text_or_empty(text))


def drop_rejected(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, with all their columns.

    ``decisions`` has one row per row of ``docs``: ``id``, ``text_key`` and ``kept``. Where
    only one of several identical rows is kept, any one of them stays.
    """
    d = (decisions.groupBy("id", "text_key").agg(F.count("*").alias("n"), F.count_if("kept").alias("n_kept"))
         .where("n_kept < n"))
    d = stored(d, "rejected")
    same = F.col(f"docs.`{id_col}`").eqNullSafe(F.col("d.id")) & (text_key(f"docs.`{text_col}`") == F.col("d.text_key"))
    out = docs.alias("docs").join(broadcast_if_small(d).alias("d"), same, "left_anti")
    repeated = d.where("n_kept > 0")
    if not repeated.isEmpty():
        one = docs.alias("docs").join(broadcast_if_small(repeated).alias("d"), same, "left_semi")
        out = out.unionByName(one.dropDuplicates([id_col, text_col]))
    return out
