"""Passages that repeat across documents, found as runs of consecutive sentences.

From every sentence on, and up to every sentence, the shortest run with enough words is hashed, so
that runs cover a passage from its first to its last sentence. Runs with the same hash are copies
of one passage; all but the first occurrence are cut out, sentence by sentence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.llm.common import stored, text_key, text_or_empty

#: A sentence ends after a full stop, question or exclamation mark before white space, or at the end of a line.
_END = re.compile(r"[.!?]\s+|\n\s*")


def sentence_ends(text: str) -> list[int]:
    """Where each sentence ends; white space belongs to the sentence before it."""
    ends = [m.end() for m in _END.finditer(text)]
    return ends if not text or ends and ends[-1] == len(text) else [*ends, len(text)]


def runs(text: str, min_words: int = 25, alone: int = 50) -> Iterator[tuple[bytes, int, int]]:
    """Key, first sentence and number of sentences of each run.

    A run has at least two sentences and ``min_words`` words, and would not without its first or
    without its last sentence; a sentence of ``alone`` words or more is one by itself too. White
    space doesn't count.
    """
    start, keys, sizes = 0, [], []
    for end in sentence_ends(text):
        words = text[start:end].split()
        sizes.append(len(words))
        keys.append(xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace")))
        start = end
    first, words, begun = 0, 0, -1  # the shortest run up to each sentence; the last first sentence that had a run
    for stop, size in enumerate(sizes, 1):
        if size >= alone:
            yield keys[stop - 1], stop - 1, 1
        words += size
        while stop - first > 2 and words - sizes[first] >= min_words:
            if first > begun:
                yield b"".join(keys[first:stop]), first, stop - first
            words -= sizes[first]
            first += 1
        if words >= min_words and stop - first >= 2:
            yield b"".join(keys[first:stop]), first, stop - first
            begun = first


def hashed_runs(docs: DataFrame, min_words: int, alone: int) -> DataFrame:
    """``id``, ``text_key``, ``first``, ``n``, a hash in two parts, and whether the document had that run before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                of, out = [], []
                for n, text in enumerate(part.column("text")):
                    seen = set()
                    for key, first, count in runs(text.as_py(), min_words, alone):
                        h = xxhash.xxh64_intdigest(key)
                        of.append(n)
                        out.append((h - (1 << 64) if h >> 63 else h, zlib.crc32(key) - (1 << 31), first, count, h in seen))
                        seen.add(h)
                if out:
                    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
                    yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(of)), part.column("text_key").take(pa.array(of)),
                                                      *map(pa.array, zip(*out), types)], ["id", "text_key", "h", "c", "first", "n", "again"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, text_key bigint, h bigint, c int, first int, n int, again boolean")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25, alone: int = 50) -> DataFrame:
    """For each text with copied passages ``id``, ``text_key`` and ``runs``, an array of ``first`` and ``n`` (sentences).

    A passage stays in the document with the smallest id, at its first place there. Rows that
    share an id count as one document; those without an id come last, and keep what no other
    document has.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_key(f"`{text_col}`").alias("text_key"), text_or_empty(f"`{text_col}`").alias("text"))
    found = stored(hashed_runs(rows, min_words, alone), "sentence_runs")
    firsts = found.groupBy("h", "c").agg(F.count("*").alias("copies"), F.min("id").alias("home")).where("copies > 1").drop("copies")
    later = found.join(stored(firsts, "repeated_runs"), ["h", "c"]).where(F.col("again") | ~F.col("id").eqNullSafe(F.col("home")))
    return later.groupBy("id", "text_key").agg(F.collect_set(F.struct("first", "n")).alias("runs"))


def without_runs(text: str, found: list[dict[str, int]]) -> tuple[str, int]:
    """The text without the sentences in the given runs, and how many those are."""
    gone = {i for r in found for i in range(r["first"], r["first"] + r["n"])}
    start, kept = 0, []
    for i, end in enumerate(sentence_ends(text)):
        if i not in gone:
            kept.append(text[start:end])
        start = end
    return "".join(kept), len(gone)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25, alone: int = 50,
                count_col: str = "cut_sentences") -> DataFrame:
    """``docs`` without copied passages, all columns, and how many sentences went in ``count_col``.

    Null texts stay null; a text that is nothing but copies becomes empty.
    """
    found = repeated_runs(docs, id_col, text_col, min_words, alone).alias("found")
    text = F.col(f"docs.`{text_col}`")
    same = F.col(f"docs.`{id_col}`").eqNullSafe(F.col("found.id")) & (text_key(text) == F.col("found.text_key"))
    joined = docs.alias("docs").join(found, same, "left").select("docs.*", F.col("found.runs").alias(count_col))
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, counts = [], []
            for text, runs_ in zip(b.column(at), b.column(b.num_columns - 1)):
                cut = without_runs(text.as_py(), runs_.as_py()) if runs_.is_valid else (text.as_py(), 0)
                texts.append(cut[0])
                counts.append(cut[1])
            columns = [*b.columns[:at], pa.array(texts, pa.string()), *b.columns[at + 1:-1], pa.array(counts, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, b.schema.names)

    return joined.mapInArrow(run, docs.select("*", F.lit(0).alias(count_col)).schema)
