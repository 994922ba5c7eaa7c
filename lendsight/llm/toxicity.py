"""Toxicity scores from subwords.

Every run of 3 to 5 bytes of a word has a vector; a text is the average of the vectors of its
distinct runs, and a linear softmax turns that into a score. Misspelt or unseen words still share
most runs with words the model was trained on. Vectors and softmax are trained together in numpy
on a bounded sample of labelled texts; scoring runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.llm.common import stored, text_or_empty

BITS = 18
SIZES = (3, 4, 5)

#: Added to the number of subwords of a text, so that a few words alone don't decide.
DAMPING = 50

_LETTER = np.zeros(256, bool)
_LETTER[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


class Model(NamedTuple):
    """``weights``: what each subword adds to the log-odds of its text, 1 MB; ``bias``: the log-odds of an empty text."""
    weights: np.ndarray
    bias: float


def subwords(text: str) -> np.ndarray:
    """Numbers below ``2 ** BITS`` for the distinct subwords of a text, in which A-Z count as lower case.

    A subword may begin or end with the edge of its word, but never spans two words.
    """
    raw = np.frombuffer(b" " + text.encode("utf-8", "replace").lower() + b" ", np.uint8)
    inside = _LETTER[raw]
    codes = np.where(inside, raw, 32).astype(np.uint32)
    gaps = np.concatenate(([0], np.cumsum(~inside)))
    found = []
    for size in SIZES:
        n = raw.size - size + 1
        if n <= 0:
            continue
        at = np.flatnonzero(gaps[size - 1:size - 1 + n] == gaps[1:1 + n])
        h = np.full(at.size, size, np.uint32)
        for k in range(size):
            h = (h * np.uint32(0x01000193)) ^ codes[at + k]
        found.append(((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS))
    if not found:
        return np.empty(0, np.int64)
    ids = np.concatenate(found).astype(np.int64)
    place, last = np.arange(ids.size), np.empty(1 << BITS, np.int64)
    last[ids] = place
    return ids[last[ids] == place]


def fit(texts: list[str], toxic: list[int], width: int = 8, rounds: int = 6, rate: float = 1000.0, batch: int = 32, seed: int = 7) -> Model:
    """Train subword vectors and a softmax over their average by gradient descent.

    ``rate`` is large because a subword's gradient shrinks with the length of its text.
    """
    y = np.asarray(toxic, np.int64)
    share = (y.sum() + 0.5) / (y.size + 1)
    if y.size == 0 or y.min() == y.max():
        return Model(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    bags = [subwords(t).astype(np.int32) for t in texts]
    vectors, layer, bias = rng.normal(0, 1e-3, (1 << BITS, width)).astype(np.float32), rng.normal(0, 0.5, (width, 2)), np.zeros(2)
    seen_layer, seen_bias = np.full(layer.shape, 1e-8), np.full(2, 1e-8)
    for _ in range(rounds):
        order = rng.permutation(y.size)
        for some in np.array_split(order, -(-y.size // batch)):
            sizes = np.array([bags[i].size for i in some])
            scale = 1 / (sizes + DAMPING)
            row, ids = np.repeat(np.arange(some.size), sizes), np.concatenate([bags[i] for i in some])
            used, at = np.unique(ids, return_inverse=True)
            mean = np.stack([np.bincount(row, v, some.size) for v in vectors[ids].T], 1) * scale[:, None]
            z = mean @ layer + bias
            p = np.exp(z - z.max(1, keepdims=True))
            error = p / p.sum(1, keepdims=True)
            error[np.arange(some.size), y[some]] -= 1
            back = (error @ layer.T) * scale[:, None]
            vectors[used] -= rate * np.stack([np.bincount(at, b[row], used.size) for b in back.T], 1)
            step = mean.T @ error
            seen_layer += step ** 2
            layer -= 0.1 * step / np.sqrt(seen_layer)
            seen_bias += error.sum(0) ** 2
            bias -= 0.1 * error.sum(0) / np.sqrt(seen_bias)
    return Model((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score(text: str, model: Model) -> float:
    """How likely a text is toxic, from 0 to 1."""
    ids = subwords(text)
    z = model.weights[ids].sum(dtype=np.float64) / (ids.size + DAMPING) + model.bias
    return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          most_toxic: int = 1500, most_clean: int = 4500, longest: int = 20_000) -> Model:
    """Fit on labelled documents: at most ``most_toxic`` and ``most_clean``, chosen by a hash of their ids.

    Only that sample reaches the driver, without texts of over ``longest`` characters. An id with
    several labels counts as toxic if any says so; null ids and labels are ignored.
    """
    known = (labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("toxic"))
             .dropna().groupBy("id").agg(F.max("toxic").alias("toxic")))
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(n) for k, n in ((1, most_toxic), (0, most_clean))]
    picked = stored(picked[0].union(picked[1]), "labelled_sample")
    rows = (docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(f"`{text_col}`").alias("text"))
            .where(F.char_length("text") <= longest).join(F.broadcast(picked), "id").dropDuplicates(["id"]).orderBy("id"))
    sample = rows.select("text", "toxic").toArrow()
    return fit(sample["text"].to_pylist(), sample["toxic"].to_pylist())


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` for each row; a null text scores like an empty one."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = pa.array([score(t.as_py(), model) for t in b.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([b.column("id"), scores], ["id", "score"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pc.less(pa.array([score(t.as_py() or "", model) for t in b.column(at)], pa.float64()), threshold))

    return docs.mapInArrow(run, docs.schema)
