"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

The trees are grown from a bounded sample and every vector is filed under one leaf of each tree. A
query walks all trees through one priority queue, so it spends its leaves where its vector lies
closest to the splits. Each leaf compares its vectors with the queries that reached it, exactly and
in double precision, and passes on only the best few per query. Leaves with very many vectors are
dealt out over several blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Forest:
    """Split nodes of all trees; child numbers below 0 are leaves (``-1 - leaf``)."""

    roots: list[int]
    normals: np.ndarray
    limits: np.ndarray
    children: np.ndarray
    leaves: int


def grow_forest(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 7) -> Forest:
    """Split unit vectors at the median of their projection on the difference of two of them."""
    rng = np.random.default_rng(seed)
    normals, limits, children, leaves, roots = [], [], [], 0, []
    for _ in range(trees):
        # (members, parent, side) of the nodes to make
        todo = [(np.arange(len(sample)), -1, 0)]
        while todo:
            members, parent, side = todo.pop()
            upper = members[:0]
            if len(members) > leaf_size:
                a, b = sample[rng.choice(members, 2, replace=False)]
                normal = a - b
                values = sample[members] @ normal
                limit = float(np.median(values))
                upper = members[values > limit]
            if len(upper):
                number = len(normals)
                normals.append(normal)
                limits.append(limit)
                children.append([0, 0])
                todo += [(members[values <= limit], number, 0), (upper, number, 1)]
            else:
                number, leaves = -1 - leaves, leaves + 1
            if parent < 0:
                roots.append(number)
            else:
                children[parent][side] = number
    width = sample.shape[1] if sample.ndim == 2 else 0
    return Forest(roots, np.array(normals).reshape(-1, width), np.array(limits), np.array(children).reshape(-1, 2), leaves)


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector in each tree."""
    found = np.empty((len(vectors), len(forest.roots)), np.int64)
    for tree, root in enumerate(forest.roots):
        node = np.full(len(vectors), root)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            side = np.einsum("ij,ij->i", vectors[inner], forest.normals[at]) > forest.limits[at]
            node[inner] = forest.children[at, side.astype(int)]
        found[:, tree] = -1 - node
    return found


def search_leaves(forest: Forest, vector: np.ndarray, count: int) -> list[int]:
    """The ``count`` leaves of all trees with the least distance to cross on the way to them."""
    margins = forest.normals @ vector - forest.limits
    queue = [(0.0, root) for root in forest.roots]
    heapq.heapify(queue)
    found: list[int] = []
    while queue and len(found) < count:
        crossed, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[node]
            near = int(margin > 0)
            heapq.heappush(queue, (max(crossed, abs(margin)), int(forest.children[node, 1 - near])))
            node = int(forest.children[node, near])
        found.append(-1 - node)
    return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    trees: int = 8,
    sample: int = 20_000,
    leaf_size: int = 256,
    visited: int = 160,
    block: int = 50_000,
) -> DataFrame:
    """The ``k`` nearest found rows of each query row (``is_query`` is an SQL condition on ``vectors``).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine of the original
    vectors; ties go to the smaller key and a query never finds itself. Vectors that are null, empty,
    all zero or hold a null or non-finite value take no part, nor do those of another length than
    most. The forest is grown from about ``sample`` rows; all rows are indexed.
    """
    numbers = F.col(vector).cast("array<double>")
    usable = (F.size(numbers) > 0) & F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    clean = vectors.where(usable & F.exists(numbers, lambda v: v != 0)).select(
        F.col(key).cast("long").alias("id"), numbers.alias("v"), F.expr(is_query).alias("asks")
    )
    sizes = clean.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    if not sizes:
        return clean.selectExpr("id query_id", "int(0) rank", "id vec_id", "double(0) score").limit(0)
    width, total = sizes[0]["width"], sizes[0]["count"]
    clean = clean.where(F.size("v") == width)
    lowest = F.xxhash64("id").bitwiseAND(F.lit((1 << 32) - 1)) < int(min(1.0, sample / total) * (1 << 32)) + 1
    chosen = clean.where(lowest).select("v").limit(2 * sample).toArrow().column("v").combine_chunks()
    forest = grow_forest(_unit(chosen.flatten().to_numpy().reshape(-1, width)), trees, leaf_size)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = leaves_of(forest, _unit(np.stack(batch["v"])))
                yield pd.DataFrame({"leaf": found.ravel(), "id": np.repeat(batch["id"].to_numpy(), trees), "v": np.repeat(batch["v"].to_numpy(), trees)})

    def seek(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, value in zip(batch["id"], batch["v"], strict=True):
                found = search_leaves(forest, _unit(value[None, :])[0], visited)
                yield pd.DataFrame({"leaf": found, "id": number, "v": [value] * len(found)})

    filed = clean.select("id", "v").mapInPandas(file, "leaf long, id long, v array<double>")
    # a leaf with more than `block` vectors is split; there are at most as many leaves as the sample allows
    counts = clean.select("id", "v").mapInPandas(file, "leaf long, id long, v array<double>").groupBy("leaf").count()
    split = {r["leaf"]: -(-r["count"] // block) for r in counts.where(F.col("count") > block).collect()}
    parts = F.lit(1)
    for leaf, count in split.items():
        parts = F.when(F.col("leaf") == leaf, F.lit(count)).otherwise(parts)
    filed = filed.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    asked = clean.where("asks").select("id", "v").mapInPandas(seek, "leaf long, id long, v array<double>")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    def compare(queries: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if queries.empty or filed.empty:
            return empty
        filed = filed.sort_values("id")
        ids, original = filed["id"].to_numpy(), np.stack(filed["v"])
        unit, results = _unit(original), [empty]
        for start in range(0, len(queries), 256):
            part = queries.iloc[start : start + 256]
            asked = np.stack(part["v"])
            # rounding makes equal vectors tie, so the stable sort prefers the smaller key
            close = np.round(_unit(asked) @ unit.T, 12)
            close[part["id"].to_numpy()[:, None] == ids[None, :]] = -2
            for row, number in enumerate(part["id"]):
                least = -np.partition(-close[row], min(k, len(ids)) - 1)[min(k, len(ids)) - 1]
                best = np.flatnonzero((close[row] >= least) & (close[row] > -2))
                best = best[np.argsort(-close[row][best], kind="stable")][:k]
                a, b = asked[row], original[best]
                score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum(axis=1)))
                results.append(pd.DataFrame({"query_id": number, "vec_id": ids[best], "score": score}))
        return pd.concat(results)

    found = asked.groupBy("leaf", "part").cogroup(filed.groupBy("leaf", "part")).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    nearest = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return nearest.select("query_id", "rank", "vec_id", "score")
