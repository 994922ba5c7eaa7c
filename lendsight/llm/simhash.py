"""Near-duplicate texts by SimHash: fingerprints at most a few bits apart are linked.

A 64-bit fingerprint is cut into so few segments that two linked ones differ by at most one
bit in some segment. Each segment is indexed once for each of its bits with that bit blanked
out, so such segments share an entry; fingerprints that meet there are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsight.llm.common import broadcast_if_small, drop_rejected, stored, text_key, text_or_empty
from lendsight.llm.components import connected_components

#: Shingles whose bits are unpacked at once: 64 bytes each.
_BLOCK = 1 << 16


def fingerprint(text: str, shingle: int = 4) -> int:
    """The SimHash of a text over runs of ``shingle`` words, A-Z in lower case.

    A bit is 1 if it is set in over half the XXH64 hashes (seed 42). Shorter texts are one
    run; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(len(words) - shingle + 1, 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        part = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id``, ``text_key`` and ``fingerprint`` (a signed 64-bit integer) for each row; null texts count as empty."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_key(f"`{text_col}`").alias("text_key"),
                       text_or_empty(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in b.column("text")), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("text_key"), pa.array(found.view(np.int64))],
                                             ["id", "text_key", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text_key bigint, fingerprint bigint")


def segments(distance: int) -> list[tuple[int, int]]:
    """The fewest cuts of 64 bits, as (first bit, width), that leave some segment at most one differing bit."""
    n = distance // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:])]


def _entries(fp: Column, lo: int, width: int) -> list[Column]:
    """The index entries of one segment: the segment without bit i, and which bit that is."""
    part = F.shiftrightunsigned(fp, lo).bitwiseAND((1 << width) - 1)
    return [F.shiftleft(F.lit(lo + i).cast("long"), 56).bitwiseOR(part.bitwiseAND(((1 << width) - 1) & ~(1 << i))) for i in range(width)]


def _spread(index: DataFrame, fps: DataFrame, cuts: list[tuple[int, int]], limit: int) -> DataFrame:
    """Add ``part``: entries with over ``limit`` fingerprints are split so that any two still meet in one part.

    An entry joins two values of a segment, so one can only be that large if a value has over
    half as many; at most ``2 * len(cuts) / limit`` values for each fingerprint are.
    """
    hot = None
    for lo, width in cuts:
        value = F.shiftrightunsigned("fp", lo).bitwiseAND((1 << width) - 1)
        large = fps.groupBy(value.alias("v")).count().where(F.col("count") > limit // 2)
        large = large.select(F.explode(F.array(*_entries(F.shiftleft("v", lo), lo, width))).alias("entry"), "count")
        hot = large if hot is None else hot.union(large)
    hot = stored(hot.groupBy("entry").agg(F.ceil(F.sum("count") * 2 / limit).alias("blocks")), "large_entries")
    if hot.isEmpty():
        return index.withColumn("part", F.lit(0).cast("long"))
    own, other = F.pmod(F.xxhash64("fp"), F.col("blocks")), F.col("other")
    return (index.join(broadcast_if_small(hot), "entry", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)).cast("long"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("entry", "fp", (F.least(own, other) * F.col("blocks") + F.greatest(own, other)).alias("part")))


def _spanning_links(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is linked among ``fps``, at most one for each: a search that drops what it has reached."""
    found, left = [], fps
    while left.size:
        queue, left = [left[0]], left[1:]
        while queue and left.size:
            x = queue.pop()
            near = np.bitwise_count(left ^ x) <= distance
            if near.any():
                reached, left = left[near], left[~near]
                found.append((np.full(reached.size, x), reached))
                queue.extend(reached)
    return found


def _links_in(keys: np.ndarray, fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links among fingerprints with the same key; ``keys`` are sorted."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, keys.size))
    found = []
    for i in np.flatnonzero(sizes > 8):
        found += _spanning_links(fps[starts[i]:starts[i] + sizes[i]], distance)
    few = np.repeat(sizes <= 8, sizes)
    keys, fps = keys[few], fps[few]
    for gap in range(1, 8):
        at = np.flatnonzero(keys[gap:] == keys[:-gap])
        if not at.size:
            break
        at = at[np.bitwise_count(fps[at] ^ fps[at + gap]) <= distance]
        found.append((fps[at], fps[at + gap]))
    return found


def linked_fingerprints(fps: DataFrame, distance: int = 4, limit: int = 1 << 22) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct values ``fp`` at most ``distance`` bits apart.

    Within an index entry only as many links are returned as connect its members, not all
    pairs. A task holds one entry at a time, 8 bytes for each fingerprint, at most ``limit``
    or so: larger ones are split.
    """
    cuts = segments(distance)
    entries = [e for lo, width in cuts for e in _entries(F.col("fp"), lo, width)]
    index = _spread(fps.select(F.explode(F.array(*entries)).alias("entry"), "fp"), fps, cuts, limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            new = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(1))).cumsum()
            for a, b in _links_in(new, rows[:, 2].view(np.uint64), distance):
                if a.size:
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns], 1)
            last = int(np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(1)).max(initial=-1)) + 1
            if held and (last or (held[-1][-1, :2] != rows[0, :2]).any()):
                yield from links(np.ascontiguousarray(np.concatenate([*held, rows[:last]])))
                held = []
            elif last:
                yield from links(rows[:last])
            held.append(rows[last:])
        if held:
            yield from links(np.concatenate(held))

    ordered = index.select("entry", "part", "fp").repartition("entry", "part").sortWithinPartitions("entry", "part")
    return ordered.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    distance: int = 4, limit: int = 1 << 22) -> DataFrame:
    """One row per input row: ``id``, ``text_key``, ``fingerprint``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id among all rows that links of at most ``distance``
    differing bits can reach; one row with that id is kept. Null texts count as empty, and
    texts without words are linked with one another. Rows with a null id are grouped like others
    and kept only where no row of the group has an id.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle).withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    fps = stored(rows.groupBy(F.col("fingerprint").alias("fp")).agg(first), "distinct_fingerprints")
    roots = connected_components(linked_fingerprints(fps.select("fp"), distance, limit))
    grouped = stored(fps.join(roots, F.col("fp") == F.col("node"), "left")
                     .select("fp", "first", F.coalesce("root", "fp").alias("root")), "fingerprint_groups")
    best = grouped.groupBy("root").agg(F.min("first").alias("best"))
    named = stored(grouped.join(best, "root").select("fp", "best"), "named_fingerprints")
    return rows.join(named, F.col("fingerprint") == F.col("fp")).select(
        "id", "text_key", "fingerprint", F.col("best.id").alias("component_id"), (F.col("best.row") == F.col("row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         distance: int = 4) -> DataFrame:
    """The rows of ``docs``, all columns, with one row for each group of near-duplicates."""
    return drop_rejected(docs, near_duplicates(docs, id_col, text_col, shingle, distance), id_col, text_col)
