"""Packing tokenized documents into sequences of a fixed length.

Only the number of pieces of each length matters for a good packing, so the problem is solved
on that histogram, whatever the size of the corpus. The linear program over all ways to fill a
sequence is solved by multiplicative weights: they price the lengths, and a knapsack finds the fills
worth most. The solution says how often to use each fill; whole repetitions are kept, and the
few pieces left over are packed greedily.
Documents then look up their place by their rank among pieces of the same length.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendsight.llm.common import broadcast_if_small, stored, text_key, text_or_empty

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces for which one task ranks rows of the same length.
_RANKED = 20_000


def byte_level_encoder(tokenizer: str) -> Callable[[str], list[int]]:
    """Token ids of a text for a byte-level BPE vocabulary in the JSON form of ``tokenizers``.

    Texts in Latin script go through ``tiktoken``, which gives the same ids several times as fast;
    others, texts that spell out a special token and those with very long white space, on which
    ``tiktoken`` fails, through ``tokenizers``.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(tokenizer)
    special = [t["content"] for t in spec["added_tokens"]]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_str(tokenizer)
    other = re.compile("|".join(["[^\\x00-\\x7e\\xa1-\\u024f]", *map(re.escape, special)]))

    blank = re.compile(r"\s{10000}")

    def encode(text: str) -> list[int]:
        slow = other.search(text) or len(text) >= 10_000 and blank.search(text)
        return exact.encode(text, add_special_tokens=False).ids if slow else fast.encode_ordinary(text)
    return encode


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 1024, end: int = 2, id_col: str = "doc_id",
                 text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize documents, end each with the id ``end`` and cut the longer ones into pieces of ``size`` tokens.

    ``tokenizer`` is the content of a vocabulary file. The first piece of a cut document is the
    short one. Returns ``id``, ``text_key``, ``piece``, ``start``, ``length``, ``crc32`` (of the
    ids as little-endian 32-bit numbers) and, with ``keep_ids``, those ``ids``. A null text
    counts as empty: one piece with the end id alone.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_key(f"`{text_col}`").alias("text_key"),
                       text_or_empty(f"`{text_col}`").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["id", "text_key", "piece", "start", "length", "crc32"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(shared.value)
        for b in batches:
            of, pieces = [], []
            for n, text in enumerate(b.column("text")):
                ids = np.array([*encode(text.as_py()), end], "<u4")
                first = ids.size % size or size
                for i, at in enumerate([0, *range(first, ids.size, size)]):
                    part = ids[at:first if i == 0 else at + size]
                    of.append(n)
                    pieces.append((i, at, part.size, zlib.crc32(part.tobytes()), part.astype(np.int32))[:5 if keep_ids else 4])
            columns = [pa.array(c) for c in zip(*pieces)] if pieces else []
            if columns:
                columns[0] = columns[0].cast(pa.int32())
                yield pa.RecordBatch.from_arrays([b.column("id").take(pa.array(of)), b.column("text_key").take(pa.array(of)), *columns], names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text_key bigint, piece int, start bigint, length bigint, crc32 bigint" + ", ids array<int>" * keep_ids)


def _knapsack(prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to ``size``: the value of the best fill with lengths priced above 0, and one length in it."""
    lengths = np.flatnonzero(prices)
    value, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    worth = prices[lengths]
    for room in range(1, size + 1):
        n = int(np.searchsorted(lengths, room, side="right"))
        value[room] = value[room - 1]
        if n:
            total = value[room - lengths[:n]] + worth[:n]
            best = int(total.argmax())
            if total[best] > value[room]:
                value[room], last[room] = total[best], lengths[best]
    return value, last


def _fill(length: int, size: int, last: np.ndarray) -> Counter:
    """One piece of a length, and the best fill of the room beside it."""
    fill, room = Counter({length: 1}), size - length
    while room > 0:
        if last[room]:
            fill[int(last[room])] += 1
        room -= int(last[room]) or 1
    return fill


def fractional_plan(total: np.ndarray, size: int, phases: int = 512, step: float = 0.25, pull: float = 0.1,
                    slack: float = 0.002, gap: float = 1e-4) -> dict[tuple[tuple[int, int], ...], float]:
    """How often to use each fill, in fractions, so that few sequences hold ``total[length]`` pieces of each length.

    This is the linear program with one variable for each fill. A length's price starts as its share of
    a sequence and falls at the rate ``pull`` with the number of times that its pieces have been placed, more often than
    once each in the course of the search. Each phase takes, for each length, the best fill that holds it, if its value is
    within ``slack`` of the best of all, for ``step`` of its scarcest length. The result is the average of the
    latest phases, at least half of them, scaled to the tokens in ``total``. Prices also prove how many sequences any
    plan needs; the search ends once the average is within ``gap`` of that.
    """
    lengths, shares = np.flatnonzero(total), np.arange(size + 1) / size
    if not lengths.size:
        return {}
    n, placed, needed, averages = np.maximum(total, 1), np.zeros(size + 1), 0.0, []
    for phase in range(phases):
        if phase & (phase - 1) == 0:
            averages = [*averages[-1:], (Counter(), np.zeros(size + 1))]
        times_placed = placed / n
        prices = np.where(total > 0, shares * np.exp(-pull * (times_placed - times_placed[lengths].min())), 0)
        value, last = _knapsack(prices, size)
        needed = max(needed, float(total @ prices) / value[size])
        for length in lengths[::-1].tolist():
            if prices[length] + value[size - length] < (1 - slack) * value[size]:
                continue
            fill = tuple(sorted(_fill(length, size, last).items()))
            times = step * min(total[of] / k for of, k in fill)
            for uses, covered in averages:
                uses[fill] += times
                for of, k in fill:
                    covered[of] += k * times
            for of, k in fill:
                placed[of] += k * times
        uses, covered = averages[0]
        if sum(uses.values()) <= needed * (1 + gap) * (covered / n)[lengths].min():
            break
    scale = float(total @ shares) / float(covered @ shares)
    return {fill: times * scale for fill, times in uses.items()}


def plan_sequences(counts: dict[int, int], size: int = 1024) -> list[tuple[int, Counter]]:
    """Ways to fill sequences, as (how many sequences, number of pieces of each length), that use up ``counts``.

    The fractional solution is rounded down to whole sequences, the most used fills first, and the
    rest is packed greedily. The work depends on ``size``, not on the number of pieces.
    """
    total = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        total[length] = n
    left, plan = total.copy(), []
    if left[size]:
        plan.append((int(left[size]), Counter({size: 1})))
        left[size] = 0
    solution = fractional_plan(left, size)
    for fill in sorted(solution, key=solution.get, reverse=True):
        times = min(int(solution[fill] + 1e-6), *(int(left[of]) // k for of, k in fill))
        if times:
            plan.append((times, Counter(dict(fill))))
            for of, k in fill:
                left[of] -= k * times
    return plan + _greedy(left, size)


def _greedy(total: np.ndarray, size: int, step: float = 0.25, pull: float = 0.1, slack: float = 0.01,
            long_first: float = 0.3) -> list[tuple[int, Counter]]:
    """Pack ``total[length]`` pieces of each length by fills chosen one after another, in whole sequences.

    A length's price is its share of a sequence, a little more for long pieces (``long_first``), which
    are harder to place later, times a weight that falls at the rate ``pull`` with the share of its
    pieces already placed. Each phase takes, for each length, the best fill that holds it, if its value is within
    ``slack`` of the best of all, for up to ``step`` of its scarcest length. When a phase can take no fill, the
    lengths that ran short leave the knapsack. When every length in it has fewer than ``1 / step``
    pieces left, the rest is packed best fit, longest first.
    """
    left, plan = total.copy(), []
    shares, short = np.arange(size + 1) / size, np.zeros(size + 1, bool)
    while (priced := (left * step >= 1) & ~short).any():
        before, lacking = left.sum(), set()
        weights = np.exp(-pull * (1 - left / np.maximum(total, 1)))
        prices = np.where(priced, shares * (1 + long_first * shares) * weights, 0)
        value, last = _knapsack(prices, size)
        for length in np.flatnonzero(prices)[::-1].tolist():
            if prices[length] + value[size - length] < (1 - slack) * value[size]:
                continue
            fill = _fill(length, size, last)
            times = int(min(left[of] // n for of, n in fill.items()))
            if times:
                times = max(1, int(step * times))
                for of, n in fill.items():
                    left[of] -= n * times
                plan.append((times, fill))
            else:
                lacking.update(of for of, n in fill.items() if left[of] < n)
        if left.sum() == before:
            short[list(lacking)] = True
    return plan + _best_fit(left, size)


def _best_fit(left: np.ndarray, size: int) -> list[tuple[int, Counter]]:
    """Pack pieces longest first, each where the least room remains; equal sequences are filled together."""
    rooms, done = [], []  # free room, a number to sort by, how many sequences, and their fill
    serial = count()
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            at = bisect_left(rooms, (length,))
            room, _, times, fill = rooms.pop(at) if at < len(rooms) else (size, 0, n, Counter())
            each = min(n, room // length)
            full = min(times, n // each)
            n -= full * each
            if fill and full < times:
                insort(rooms, (room, next(serial), times - full, fill))
            fill, room = fill + Counter({length: each}), room - each * length
            if room:
                insort(rooms, (room, next(serial), full, fill))
            else:
                done.append((full, fill))
    return done + [(times, fill) for _, _, times, fill in rooms]


def _places(plan: list[tuple[int, Counter]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Which ranks of each length go where: length, first rank, end rank, first sequence, pieces in each sequence, offset."""
    used, sequence = Counter(), 0
    for times, fill in plan:
        offset = 0
        for length, n in fill.items():
            yield length, used[length], used[length] + n * times, sequence, n, offset
            used[length] += n * times
            offset += n * length
        sequence += times


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``size``, in few sequences without gaps.

    ``pieces`` should be a stored table. The driver sees the histogram of lengths alone, and what
    it sends back has a bounded number of rows for each length.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    spread = 1 + sum(counts.values()) // _RANKED
    keys = [c for c in pieces.columns if c != "ids"]
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(spread)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "part").count().withColumn("skip", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    ranked = (dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy(*(k for k in keys if k != "length"))))
              .join(broadcast_if_small(stored(firsts, "first_ranks")), ["length", "part"])
              .withColumn("rank", F.col("rank") - 1 + F.col("skip")))
    places = pieces.sparkSession.createDataFrame(
        list(_places(plan_sequences(counts, size))), "of long, first long, end long, sequence long, each long, at long")
    nth = F.col("rank") - F.col("first")
    here = (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(places), here).select(
        *pieces.columns, (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"))
