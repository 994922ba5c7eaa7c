"""Text quality scores from statistics of a document.

Shares of characters, word shapes and repetitions describe a document in a few numbers. Random
Fourier features approximate a Gaussian kernel over them; ridge regression on these features
needs only sums over documents, which every partition adds up for itself. An isotonic
curve then turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.llm.common import stored, text_or_empty

#: Labelled documents are dealt to so many folds. The isotonic curve is fitted to outputs for documents whose own fold was left out.
FOLDS = 5

# Kinds of bytes: white space, small letters, capitals, digits, letters beyond ASCII, stops, other common marks, the rest.
_KIND = np.full(256, 7, np.uint8)
for _i, _some in enumerate([b"\t\n\v\f\r ", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                            bytes(range(128, 256)), b".,", b";:?'\"()-"]):
    _KIND[[*_some]] = _i


class Model(NamedTuple):
    """Scaled statistics feed random waves; ``weights`` combine them, and the curve turns that output into a probability."""
    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_at: np.ndarray
    curve_is: np.ndarray


def statistics(text: str) -> np.ndarray:
    """What a text looks like: its length, kinds of characters, shapes of words and lines, and how often they repeat."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KIND[raw], minlength=8) / max(raw.size, 1)
    words, lines = text.split(), [x for x in text.split("\n") if x]
    n, n_lines = max(len(words), 1), max(len(lines), 1)
    length = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    shares = [len(set(words)) / n, sum(map(eq, words, words[1:])) / n, sum(map(str.isupper, words)) / n, sum(map(str.isalpha, words)) / n,
              np.count_nonzero(length == 1) / n, np.count_nonzero(length > 20) / n]
    return np.array([np.log1p(len(text)), np.log1p(n / n_lines), np.log1p(n_lines), len(set(lines)) / n_lines,
                     np.log1p(length.mean()), np.log1p(length.std()), *shares, *np.sqrt(kinds)])


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``stats`` for each row; a null text counts as empty."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            stats = pa.array([statistics(t.as_py()) for t in b.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column("id"), stats], ["id", "stats"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, stats array<double>")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _features(stats: np.ndarray, model: Model) -> np.ndarray:
    """Random Fourier features and a constant."""
    x = np.clip((stats - model.mean) / model.scale, -8, 8)
    return np.concatenate((np.cos(x @ model.waves + model.phases) * np.sqrt(2 / model.phases.size), np.ones((len(x), 1))), 1)


def _normal_equations(rows: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each fold, the sums of feature products and of features times labels.

    A partition adds up its own documents and sends one row for each row of the matrix, so
    neither a task nor the driver ever holds more than a few such matrices.
    """
    width, size = model.mean.size, model.phases.size + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1))
        for b in batches:
            fold, y, z = b["fold"].to_numpy(), b["label"].to_numpy(), _features(_matrix(b["stats"], width), model)
            for k in range(FOLDS):
                mine = fold == k
                sums[k] += z[mine].T @ np.column_stack((z[mine], y[mine]))
        if sums.any():
            ends = pa.array(np.arange(FOLDS * size + 1, dtype=np.int32) * (size + 1))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(FOLDS * size)), pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))], ["at", "sums"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(_matrix(b["sums"], size + 1).sum(0) for b in batches)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total], pa.list_(pa.float64()))], ["at", "sums"])

    kind = "at bigint, sums array<double>"
    found = rows.mapInArrow(add_up, kind).groupBy("at").applyInArrow(merge, kind).orderBy("at").toArrow()
    sums = np.array(found["sums"].to_pylist()).reshape(FOLDS, size, size + 1)
    return sums[:, :, :-1], sums[:, :, -1]


def train(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", waves: int = 384,
          width: float = 4.0, ridge: float = 1e-3, seed: int = 11) -> Model | float:
    """Fit on all labelled documents among ``stats``, as ``describe`` returns them.

    ``width`` is the kernel's, in standard deviations; ``ridge`` is the penalty for each labelled document. An id with
    several labels counts as good if any says so; null ids and labels are ignored. If all labels are alike, or
    there are none, the share of good ones is returned, with one good and one bad added.
    """
    from pyspark.ml.functions import array_to_vector  # here, as Python workers import this module and needn't wait for MLlib
    from pyspark.ml.regression import IsotonicRegression

    known = (labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("double").alias("label"))
             .dropna().groupBy("id").agg(F.max("label").alias("label")))
    rows = stored(stats.join(known, "id").withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int")), "labelled_statistics")
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return (good + 1) / (n + 2)
    size = statistics("").size
    at = [F.col("stats")[i] for i in range(size)]
    moments = rows.agg(*map(F.avg, at), *map(F.stddev_pop, at)).first()
    rng = np.random.default_rng(seed)
    model = Model(np.array(moments[:size]), np.maximum(moments[size:], 1e-6), rng.normal(0, 1 / width, (size, waves)),
                  rng.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), np.zeros(1), np.zeros(1))
    products, targets = _normal_equations(rows, model)
    penalty = np.diag(np.append(np.full(waves, ridge * n), 0))

    def solve(without: int | None) -> np.ndarray:
        used = [k for k in range(FOLDS) if k != without]
        return np.linalg.lstsq(products[used].sum(0) + penalty, targets[used].sum(0), rcond=None)[0]

    folds = np.stack([solve(k) for k in range(FOLDS)], 1)

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = (_features(_matrix(b["stats"], size), model) @ folds)[np.arange(b.num_rows), b["fold"].to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array(np.round(out, 3)), b["label"]], ["output", "label"])

    # Outputs in steps of 0.001 are few enough for one task.
    curve = (rows.mapInArrow(held_out, "output double, label double").groupBy(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "output")).alias("output"))
             .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
             .withColumn("features", array_to_vector(F.array("output"))))
    fitted = IsotonicRegression(weightCol="weight").fit(curve)
    return model._replace(weights=solve(None), curve_at=fitted.boundaries.toArray(), curve_is=fitted.predictions.toArray())


def score_statistics(stats: DataFrame, model: Model | float) -> DataFrame:
    """``id`` and ``score``, the probability of good quality from 0 to 1, for each row that ``describe`` returned."""
    if isinstance(model, float):
        return stats.select("id", F.lit(model).alias("score"))
    width = model.mean.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = _features(_matrix(b["stats"], width), model) @ model.weights
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(np.interp(out, model.curve_at, model.curve_is))], ["id", "score"])

    return stats.mapInArrow(run, f"id {stats.schema['id'].dataType.simpleString()}, score double")
