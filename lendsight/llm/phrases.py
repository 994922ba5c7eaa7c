"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Phrases grow by one word at a time. Those known to be frequent go to every task as a
double-array trie; numpy moves the states of all text positions through it together, one word
at a time. A longer phrase can only be frequent where the phrase without its last word and the
one without its first both are, so only such places are counted. Each task adds up its own
texts and Spark sums the tasks. Words travel as 64-bit hashes of language and word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsight.llm.common import broadcast_if_small, stored, text_or_empty

#: Phrases in one trie: up to 200 MB at five words each. More phrases go into several tries, each with its own pass.
TRIE_PHRASES = 1_000_000

#: Text positions advanced at once.
_BLOCK = 1 << 20


class Trie(NamedTuple):
    """From state s, the word ``alphabet[i]`` leads to state ``t = base[s] + i`` if ``check[t] == s``; state 0 is the root."""
    alphabet: np.ndarray
    base: np.ndarray
    check: np.ndarray


def build_trie(phrases: np.ndarray, seed: int = 1) -> Trie:
    """The double-array trie of distinct phrases of equal length, one per row of word hashes."""
    alphabet, labels = np.unique(phrases, return_inverse=True)
    labels, width = labels.reshape(phrases.shape), alphabet.size
    rng = np.random.default_rng(seed)
    room = 64 + 4 * phrases.size
    base, check = np.zeros(width + room, np.int32), np.full(width + room, -1, np.int32)
    check[0] = -2
    state = np.zeros(len(phrases), np.int64)
    for column in labels.T:
        edges, at = np.unique(state * width + column, return_inverse=True)
        parent, label = np.divmod(edges, width)
        starts = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1])))
        sizes = np.diff(np.append(starts, parent.size))
        for i in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            mine = label[starts[i]:starts[i] + sizes[i]]
            tries, found = max(1, 4096 // mine.size), np.empty(0, np.int64)
            for _ in range(200):
                bases = rng.integers(0, check.size - width, tries)
                found = bases[(check[bases[:, None] + mine] == -1).all(1)]
                if found.size:
                    break
            else:  # no gap fits these labels: put them behind everything else
                found = np.array([check.size])
                base = np.concatenate((base, np.zeros(width, np.int32)))
                check = np.concatenate((check, np.full(width, -1, np.int32)))
            base[parent[starts[i]]] = found[0]
            check[found[0] + mine] = parent[starts[i]]
        alone = starts[sizes == 1]
        free = width + np.flatnonzero(check[width:] == -1)[:alone.size]
        base[parent[alone]] = free - label[alone]
        check[free] = parent[alone]
        state = (base[parent] + label)[at]
    return Trie(alphabet, base, check)


def find_phrases(words: np.ndarray, trie: Trie, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of the trie start among ``words``, in ascending order, and the states that they end in."""
    label = np.searchsorted(trie.alphabet, words)
    label[label == trie.alphabet.size] = 0
    known = trie.alphabet[label] == words
    at = np.flatnonzero(known[:max(words.size - length + 1, 0)])
    state = np.zeros(at.size, np.int64)
    for step in range(length):
        onward = trie.base[state] + label[at + step]
        fits = known[at + step] & (trie.check.take(onward, mode="clip") == state)
        at, state = at[fits], onward[fits]
    return at, state


def spell(trie: Trie, state: np.ndarray, length: int) -> np.ndarray:
    """The phrases that end in these states, one per row of word hashes."""
    words = np.empty((state.size, length), np.int64)
    for i in reversed(range(length)):
        parent = trie.check[state]
        words[:, i] = trie.alphabet[state - trie.base[parent]]
        state = parent
    return words


def count_longer(words: np.ndarray, trie: Trie, length: int, whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """State, following word and number of the phrases one word longer than those of the trie.

    Hash 0 ends a piece of text. If ``whole``, the trie has all frequent phrases, so the last ``length`` words
    must be in it too, and the following word is a place in its alphabet. Otherwise it is a hash.
    """
    at, state = find_phrases(words, trie, length)
    if whole:
        starts = np.zeros(words.size + 1, bool)
        starts[at] = True
        longer = starts[at + 1]
    else:
        longer = np.append(words, 0)[at + length] != 0
    at, state = at[longer], state[longer]
    follows, which = np.unique(words[at + length], return_inverse=True)
    pairs, n = np.unique(state * max(follows.size, 1) + which, return_counts=True)
    state, which = np.divmod(pairs, max(follows.size, 1))
    return state, np.searchsorted(trie.alphabet, follows)[which] if whole else follows[which], n


def _grow(texts: DataFrame, phrases: DataFrame, length: int, least: int, limit: int) -> DataFrame:
    """``phrase`` and ``f`` for phrases of one word more than ``phrases`` that occur at least ``least`` times."""
    shards = max(1, -(-phrases.count() // limit))
    whole, counts = shards == 1, []
    for shard in range(shards):
        mine = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(shards)) == shard).select("phrase").toArrow()["phrase"].combine_chunks()
        if not len(mine):
            continue
        sent = texts.sparkSession.sparkContext.broadcast(build_trie(mine.flatten().to_numpy().reshape(-1, length)))
        # With all words at hand, one small number stands for a phrase while it is counted.
        keys = ["code"] if whole else ["state", "next"]

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for b in batches:
                words = b.column(0).flatten().to_numpy()
                for lo in range(0, words.size, _BLOCK):
                    state, follows, n = count_longer(words[lo:lo + _BLOCK + length], sent.value, length, whole)
                    found = [state * sent.value.alphabet.size + follows] if whole else [state, follows]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(n)], [*keys, "f"])

        def name(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for b in batches:
                state, follows = b.column(0).to_numpy(), b.column(1).to_numpy()
                if whole:
                    state, follows = np.divmod(state, sent.value.alphabet.size)
                    follows = sent.value.alphabet[follows]
                phrase = np.column_stack((spell(sent.value, state, length), follows))
                ends = pa.array(np.arange(len(phrase) + 1, dtype=np.int32) * (length + 1))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(phrase.ravel())), b["f"]], ["phrase", "f"])

        part = texts.mapInArrow(count, ", ".join(f"{k} bigint" for k in [*keys, "f"])).groupBy(*keys).agg(F.sum("f").alias("f"))
        part = part.where(F.col("f") >= least).mapInArrow(name, "phrase array<bigint>, f bigint")
        counts.append(stored(part, "frequent_phrases"))
    return reduce(DataFrame.union, counts) if counts else phrases.limit(0)


def _tokens(text: Column) -> Column:
    """Words of a text, A-Z in lower case, with a line feed between pieces."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.split(F.regexp_replace(lower, r"[.,;:!?\x0A-\x0D]+", " \n "), r"[ \t]+")


def collocations(docs: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = 5, least: int = 100,
                 top: int = 2000, limit: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Punctuation and line ends separate phrases. Phrases have 2 to ``longest`` words and occur ``a >= least``
    times. Cut in two parts that occur ``l`` and ``r`` times, a phrase scores
    ``floor(1000 * a * n / (l * r))``, ``n`` being all words of the language; the cut with the
    lowest score counts, the earliest of several. A phrase is left out if a longer one holds it
    each time it occurs. Ties go to the larger ``a``, then to the phrase in byte order.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Null texts are empty and a null language is ``und``; repeated rows count each time. Texts may have any length.
    """
    rows = docs.select(F.coalesce(F.col(f"`{group_col}`"), F.lit("und")).alias("lang"), text_or_empty(f"`{text_col}`").alias("text"))
    tokens = rows.select("lang", _tokens(F.col("text")).alias("tokens"))
    codes = F.transform("tokens", lambda t: F.when((t == "\n") | (t == ""), 0).otherwise(F.xxhash64("lang", t)))
    texts = stored(tokens.select(F.concat(codes, F.array(F.lit(0).cast("long"))).alias("codes")), "hashed_words")
    words = (tokens.select("lang", F.explode("tokens").alias("word")).where("word NOT IN ('', '\n')")
             .groupBy("lang", "word").agg(F.count("*").alias("f")))
    words = stored(words, "word_counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = stored(words.where(F.col("f") >= least).withColumn("code", F.xxhash64("lang", "word")), "frequent_words")

    by_length = [words.select(F.array("code").alias("phrase"), "f")]
    for length in range(1, longest):
        by_length.append(_grow(texts, by_length[-1], length, least, limit))
    return _ranked(reduce(DataFrame.union, by_length), words, totals, top)


def _ranked(frequent: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score, filter and rank frequent phrases, given as word hashes."""
    lookup = broadcast_if_small(frequent)
    size = F.size("phrase")
    longer = frequent.where(size > 2)
    inner = F.explode(F.array(F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1)))
    held = longer.select(inner.alias("phrase"), "f").groupBy("phrase").agg(F.max("f").alias("in_longer"))
    kept = (frequent.where(size > 1).join(held, "phrase", "left").where("in_longer IS NULL OR in_longer < f")
            .select("phrase", F.col("f").alias("a")))

    known = broadcast_if_small(words.select("code", "lang", "word"))
    spelt = (kept.select("phrase", "a", F.posexplode("phrase").alias("at", "code")).join(known, "code")
             .groupBy("phrase", "a").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
             .select("phrase", "a", "lang", F.array_join("words.word", " ").alias("text")))
    part = [lookup.select(F.col("phrase").alias(side), F.col("f").alias(side[0])) for side in ("left", "right")]
    cut = (spelt.join(broadcast_if_small(totals), "lang")
           .withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
           .withColumn("left", F.slice("phrase", F.lit(1), F.col("k"))).withColumn("right", F.slice("phrase", F.col("k") + 1, size - F.col("k")))
           .join(broadcast_if_small(part[0]), "left").join(broadcast_if_small(part[1]), "right"))
    a, n, l, r = (f"CAST({c} AS DECIMAL(38, 0))" for c in "anlr")
    scored = cut.withColumn("score", F.expr(f"(1000 * {a} * {n}) DIV ({l} * {r})"))
    best = scored.groupBy("phrase", "a", "lang", "text", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rows = best.select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part_of).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
