"""Exact search for the vectors with the largest inner products, with a cover tree on both sides.

Queries and candidates are dealt into blocks, and each pair of blocks is one task. There both are
indexed by cover trees. A query node and a candidate node are skipped together when no pair below
them, by their centres and covering radii, can beat the worst k-th score among the node's queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsight.llm.common import stored

#: Rows of one block, at most: 32 MB for 64 components.
BLOCK = 1 << 16

#: Nodes that a node splits into, and rows below which it doesn't.
SPLIT, LEAF = 8, 512


class Node(NamedTuple):
    centre: np.ndarray
    norm: float
    radius: float
    rows: np.ndarray
    children: list[Node]


def build(points: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """A cover tree over the rows of ``points``.

    A node's children are found farthest first: every row is as close to its child's centre as
    the centres are apart, and the node's own centre is among them.
    """
    rows = np.arange(len(points)) if rows is None else rows
    centre = int(rows[0]) if centre is None else centre
    near = np.linalg.norm(points[rows] - points[centre], axis=1)
    node = Node(points[centre], float(np.linalg.norm(points[centre])), float(near.max()), rows, [])
    if len(rows) > LEAF and node.radius > 0:
        own, centres = np.zeros(len(rows), np.int64), [centre]
        while len(centres) < SPLIT and near.max() > 0:
            centres.append(int(rows[near.argmax()]))
            to = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
            own[to < near] = len(centres) - 1
            near = np.minimum(near, to)
        node.children.extend(build(points, rows[own == i], c) for i, c in enumerate(centres) if (own == i).any())
    return node


def dual_search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ids and scores of its ``k`` best points, ties to smaller ids; -inf where there are fewer.

    A point with the query's own id is no candidate.
    """
    best, best_ids = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), ids.dtype)

    def bound(q: Node, p: Node) -> float:
        top = q.centre @ p.centre + q.radius * p.norm + p.radius * q.norm + q.radius * p.radius
        return top + 1e-9 * abs(top) + 1e-6

    def compare(q: np.ndarray, p: np.ndarray) -> None:
        scores = queries[q] @ points[p].T
        scores[query_ids[q][:, None] == ids[p]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(p) > k else np.full(len(q), -np.inf)
        row, column = np.nonzero(scores >= np.maximum(best[q, -1], least)[:, None])
        if row.size:
            rows = np.concatenate([np.repeat(np.arange(len(q)), k), row])
            values = np.concatenate([best[q].ravel(), scores[row, column]])
            names = np.concatenate([best_ids[q].ravel(), ids[p[column]]])
            order = np.lexsort((names, -values, rows))
            first = order[np.searchsorted(rows[order], np.arange(len(q)))[:, None] + np.arange(k)]
            best[q], best_ids[q] = values[first], names[first]

    todo = [(np.inf, build(queries), build(points))] if len(queries) and len(points) else []
    while todo:
        most, q, p = todo.pop()
        if most < best[q.rows, -1].min():
            continue
        if p.children and (not q.children or p.radius >= q.radius):
            todo += sorted(((bound(q, c), q, c) for c in p.children), key=lambda x: x[0])
        elif q.children:
            todo += [(bound(c, p), c, p) for c in q.children]
        else:
            for of in range(0, len(q.rows), 1024):  # equal vectors can fill a leaf of any size
                for at in range(0, len(p.rows), 4096):
                    compare(q.rows[of:of + 1024], p.rows[at:at + 4096])
    return best_ids, best


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                 scale: float = 256.0, block: int = BLOCK) -> DataFrame:
    """The ``k`` best rows for each query row: ``query_id``, ``rank`` (from 1), ``id`` and ``score``.

    Components count as ``floor(scale * x)``, so that scores are whole numbers and exact. Every
    row but those with the query's id is a candidate; equal scores go to the smaller id. Rows
    without an id, and vectors that are null or hold a null or non-finite component, take no
    part; shorter vectors count as padded with zeros, and identical rows count once.
    """
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double")).alias("v"), is_query.alias("q"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("v"))).withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    rows = stored(rows.dropDuplicates(["id", "v"]), "whole_vectors")
    n, n_queries, width = rows.agg(F.count("*"), F.count_if("q"), F.max(F.size("v"))).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-n // block), min(2 * cores, n // 2048), 1)
    groups = max(-(-n_queries // block), 1)
    whole = F.slice(F.concat("v", F.array_repeat(F.lit(0.0), width or 0)), 1, max(width or 0, 1))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def of(count: int) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.lit(count)).cast("int")

    points = rows.select("id", whole.alias("v"), F.lit(False).alias("query"), of(blocks).alias("block"), every(groups).alias("group"))
    queries = rows.where("q").select("id", whole.alias("v"), F.lit(True).alias("query"), every(blocks).alias("block"), of(groups).alias("group"))

    def search(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        values = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asks = table["query"].to_numpy()
        found, scores = dual_search(ids[asks], values[asks], ids[~asks], values[~asks], k)
        real = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(ids[asks], real.sum(1)), "id": found[real], "score": scores[real].astype(np.int64)})

    kind = rows.schema["id"].dataType.simpleString()
    found = points.unionByName(queries).groupBy("block", "group").applyInArrow(search, f"query_id {kind}, id {kind}, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
