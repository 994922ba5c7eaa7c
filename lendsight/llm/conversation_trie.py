"""The prefix trie of conversations: how many share their first turns, and what caching those would save.

Following each conversation from its start would make the longest one set the pace. Instead
sequences are cut at half their depth, again and again, until pieces have at most ``SPAN``
turns. All pieces are named at once, upper and lower ones alike; the name of what lies above a
cut then makes the names below it unique. Totals return the same way: what a lower piece adds
up to is grafted onto the pieces above it. So the number of steps grows with the logarithm of
the depth, and no task holds more than ``SPAN`` turns of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsight.llm.common import stored, text_or_empty

SPAN = 64

#: Conversation ids joined to one string at a time before they are hashed.
_IDS = 4096


def number_turns(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``conv_id``, ``depth`` from 1, ``role``, ``text`` and ``length``, the conversation's number of turns.

    Turns are ordered by ``turn_col``, null first, then by role and text, and null roles and texts are
    empty. Rows without a conversation id are left out. Rows are sorted over all tasks, so
    one conversation may hold any share of them.
    """
    rows = (conversations.select(F.col(f"`{id_col}`").cast("long").alias("conv_id"), F.col(f"`{turn_col}`").alias("turn"),
                                 text_or_empty(f"`{role_col}`").alias("role"), text_or_empty(f"`{text_col}`").alias("text"))
            .where("conv_id IS NOT NULL").withColumn("begins", F.substring("text", 1, 50)))
    order = ["conv_id", "turn", "role", "begins"]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
                  .select("conv_id", "role", "text", F.monotonically_increasing_id().alias("at")), "sorted_turns")
    rows = rows.withColumn("task", F.shiftright("at", 33))
    tasks = rows.groupBy("conv_id", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    each = Window.partitionBy("conv_id")
    before = F.coalesce(F.sum("n").over(each.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = tasks.select("conv_id", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(each).alias("length"))
    return rows.join(tasks, ["conv_id", "task"]).select("conv_id", (F.col("at") + F.col("shift") + 1).alias("depth"), "role", "text", "length")


def _name(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _others(parts: DataFrame, add: Callable[[Column, Column], Column], nothing: Column, later: bool = False) -> DataFrame:
    """For each piece of a conversation, the values of all earlier (or ``later``) pieces added up.

    ``parts`` has ``conv_id``, ``part`` (0, 1, ...) and ``value``. Two neighbours are the halves of a piece twice
    as long, for which the same question is asked again.
    """
    if not parts.agg(F.max("part")).first()[0]:
        return parts.withColumn("value", nothing)
    odd = F.col("part") % 2 == 1
    halves = stored(parts.groupBy("conv_id", F.shiftright("part", 1).alias("whole")).agg(
        F.first(F.when(~odd, F.col("value")), True).alias("a"), F.first(F.when(odd, F.col("value")), True).alias("b")), "trie_halves")
    both = F.when(F.col("b").isNull(), F.col("a")).otherwise(add(F.col("a"), F.col("b")))
    outside = _others(halves.select("conv_id", F.col("whole").alias("part"), both.alias("value")), add, nothing, later)
    rows = halves.join(outside.withColumnRenamed("part", "whole"), ["conv_id", "whole"])
    value = F.col("value")
    upper = F.when(F.col("b").isNull(), value).otherwise(add(F.col("b"), value)) if later else value
    lower = value if later else add(value, F.col("a"))
    pair = F.array(F.struct((F.col("whole") * 2).alias("part"), upper.alias("value"), F.lit(True).alias("there")),
                   F.struct((F.col("whole") * 2 + 1).alias("part"), lower.alias("value"), F.col("b").isNotNull().alias("there")))
    return rows.select("conv_id", F.explode(pair).alias("p")).where("p.there").select("conv_id", "p.part", "p.value")


def _named(steps: DataFrame, span: int) -> DataFrame:
    """Add ``node``, a digest of all turns up to each one."""
    def extend(names: Column, turn: Column) -> Column:
        return F.concat(names, F.array(_name(F.coalesce(F.try_element_at(names, F.lit(-1)), F.unhex(F.lit(""))), turn["key"])))

    chain = F.aggregate("turns", F.expr("CAST(array() AS ARRAY<BINARY>)"), extend)
    pieces = stored(steps.groupBy("conv_id", F.floor(F.col("depth") / span).alias("part"))
                    .agg(F.array_sort(F.collect_list(F.struct("depth", "key", "words", "ends"))).alias("turns"))
                    .withColumn("names", chain), "trie_pieces")
    above = _others(pieces.select("conv_id", "part", F.element_at("names", -1).alias("value")), _name, F.unhex(F.lit("")))
    turn = F.explode(F.arrays_zip("turns", "names")).alias("t")
    return (pieces.join(above, ["conv_id", "part"]).select("conv_id", "part", "value", turn)
            .select("conv_id", "part", "t.turns.depth", "t.turns.words", "t.turns.ends", _name(F.col("value"), F.col("t.names")).alias("node")))


def _digests(members: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: SHA-256 of the node's ``conv_id`` values in ascending order, joined by commas.

    Ids are joined in groups first, which then pass through the hash one after another.
    """
    groups = (members.groupBy("node", F.floor(F.col("conv_id") / _IDS).alias("at"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for b in batches:
            done: list[tuple[bytes, str]] = []
            for key, ids in zip(b["node"].to_pylist(), b["ids"].to_pylist()):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
            yield _pairs(done)
        if node is not None:
            yield _pairs([(node, digest.hexdigest())])

    return groups.repartition("node").sortWithinPartitions("node", "at").mapInArrow(run, "node binary, ends_sha256 string")


def _pairs(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", span: int = SPAN) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (``depth`` 0) on.

    Conversations that begin with a node's turns are its members. ``conv_id`` is the smallest one, and
    ``parent_conv_id`` that of the node one turn shorter; ``n_convs`` counts members, ``n_children`` and
    ``n_leaves`` the nodes one turn longer and those without any below (or at) the node. ``saved_tokens`` is what need
    not be read again if each shared turn is kept: words times members but one, summed over the
    node and all below it. ``ends_sha256`` digests the members that end there.

    ``conversations`` may list ids that have no turns. Turns are read as ``number_turns`` says;
    repeated rows are turns of their own. Without any id the result is empty.
    """
    numbered = number_turns(turns, id_col, turn_col, role_col, text_col)
    key = _name(F.char_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))
    words = F.regexp_count("text", F.lit(r"[^ \t-\r]+")).cast("long")
    steps = stored(numbered.select("conv_id", "depth", key.alias("key"), words.alias("words"), (F.col("depth") == F.col("length")).alias("ends")), "turn_digests")
    tops = steps.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        ids = conversations.select(F.col(f"`{id_col}`").cast("long").alias("conv_id")).dropna().distinct()
        tops = tops.union(ids.join(tops, "conv_id", "left_anti").withColumn("ends", F.lit(True)))
    tops = tops.select("conv_id", F.lit(0).cast("long").alias("depth"), F.unhex(F.lit("")).alias("key"), F.lit(0).cast("long").alias("words"), "ends")
    rows = stored(_named(steps.unionByName(tops), span), "named_turns")

    nodes = rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("words").alias("words"),
                                     F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"))
    nodes = stored(nodes, "trie_nodes")

    # Each node counts once, for its smallest member. Its ancestors then find it below that member.
    own = nodes.select("conv_id", "depth", F.struct((F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"),
                                                    ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).alias("own"))
    child = nodes.select("conv_id", (F.col("depth") - 1).alias("depth"), F.lit(1).alias("child"))
    valued = rows.join(own, ["conv_id", "depth"], "left").join(child, ["conv_id", "depth"], "left")
    up = Window.partitionBy("conv_id", "part").orderBy(F.desc("depth"))
    sums = [F.coalesce(F.sum(f"own.{c}").over(up), F.lit(0)).alias(c) for c in ("leaves", "saved")]
    valued = stored(valued.select("conv_id", "part", "depth", "node", "child", F.struct(*sums).alias("sums")), "trie_sums")
    below = _others(valued.groupBy("conv_id", "part").agg(F.min_by("sums", "depth").alias("value")),
                    lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in ("leaves", "saved"))),
                    F.struct(F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")), later=True)
    totals = (valued.join(below, ["conv_id", "part"]).groupBy("node")
              .agg(F.count("child").alias("n_children"), F.sum(F.col("sums.leaves") + F.col("value.leaves")).alias("n_leaves"),
                   F.sum(F.col("sums.saved") + F.col("value.saved")).alias("saved_tokens")))

    # A member is the smallest of all nodes from some depth on; only there does the parent have another one.
    heads = nodes.groupBy("conv_id").agg(F.min("depth").alias("depth")).where("depth > 0")
    above = heads.join(rows.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent")), ["conv_id", "depth"])
    parents = above.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent").drop("parent")
    parents = stored(parents, "trie_parents")
    return (nodes.join(totals, "node").join(_digests(rows.where("ends").select("node", "conv_id")), "node", "left")
            .join(parents, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
