"""Exact duplicates, found by refining groups: by length, then by a hash of the beginning, then by a full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.llm.common import BROADCAST_ROWS, broadcast_if_small, drop_rejected, stored, text_key, text_or_empty

#: The white space that does not count when texts are compared.
BLANKS = " \t\n\x0b\f\r"


def without_blanks(text: Column) -> Column:
    return F.translate(text, BLANKS, "")


def _shared(rows: DataFrame, keys: list[str], limit: int) -> DataFrame | None:
    """The values of ``keys`` that several rows have, or None if they are too many to send to every executor."""
    shared = stored(rows.groupBy(*keys).count().where("count > 1").select(*keys), "shared_keys")
    return F.broadcast(shared.withColumn("shared", F.lit(True))) if shared.limit(limit + 1).count() <= limit else None


def _mark(rows: DataFrame, shared: DataFrame | None, keys: list[str]) -> DataFrame:
    if shared is None:
        return rows.withColumn("shared", F.lit(True))
    return rows.join(shared, keys, "left").withColumn("shared", F.coalesce("shared", F.lit(False)))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 256,
                     hash_all: bool = False, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Group texts that are equal without their white space; one row per input row.

    Returns ``id``, ``text_key``, ``sha256`` (of the text without white space), ``keep_id``,
    ``group_size`` and ``kept``. The row with the longest original text stays, then the one
    with the smallest id (null last), then any one of identical rows. Null and empty texts
    are equal.

    Only rows whose length, and then whose first ``prefix`` characters, others share have their
    whole text hashed; ``sha256`` is null for the rest unless ``hash_all``. The lists of shared
    lengths and beginnings only save work: beyond ``limit`` entries every row goes on to the
    next test. Texts are never shuffled.
    """
    text = text_or_empty(f"`{text_col}`")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    sized = rows.withColumn("bare", without_blanks(F.col("text"))).withColumn("size", F.octet_length("bare"))
    by_size = _shared(sized, ["size"], limit)
    begun = _mark(sized, by_size, ["size"]).withColumn("head", F.when(F.col("shared"), F.xxhash64(F.substring("bare", 1, prefix))))
    begun = begun.drop("shared")
    by_head = _shared(begun.where("head is not null"), ["size", "head"], limit)
    marked = _mark(begun, by_head, ["size", "head"])
    digest = F.sha2("bare", 256)
    signed = stored(marked.select(
        "id", text_key("text").alias("text_key"), F.char_length("text").alias("chars"), "shared",
        (digest if hash_all else F.when(F.col("shared"), digest)).alias("sha256"),
        F.monotonically_increasing_id().alias("row")), "text_signatures")
    first = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    groups = (signed.where("shared").groupBy(F.col("sha256").alias("of")).agg(F.count("*").alias("n"), first)
              .where("n > 1"))
    groups = broadcast_if_small(stored(groups, "text_groups"))
    out = signed.join(groups, F.col("shared") & (F.col("sha256") == F.col("of")), "left")
    return out.select("id", "text_key", "sha256",
                      F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
                      F.coalesce("n", F.lit(1)).alias("group_size"),
                      (F.col("n").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row for each group of equal texts."""
    return drop_rejected(docs, exact_duplicates(docs, id_col, text_col), id_col, text_col)
