"""Nearest neighbours by cosine with a forest of random-projection trees.

The trees are fitted on a bounded sample of vectors, then every row is routed
to one leaf of each tree. A query walks all trees through one priority queue,
nearest splitting planes first, and stops after a number of leaves; the rows in
them are its candidates, which are reranked by their exact cosine. How many
leaves it takes depends on the vectors: few where they form clusters, many where
they point everywhere. It is measured on the sample, for the recall asked for.

Neighbouring leaves form a branch. A query goes once to each branch in which it
visits leaves and takes only its best rows from there, so what is sent and
returned for a query does not grow with the number of leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows and queries that one task compares at a time; fuller branches are split into blocks.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4_000
#: A tree has at least 2 to this power of branches, each compared as a whole; more only where those would exceed a block.
BRANCH_LEVEL = 4


@dataclass
class Forest:
    """Splitting planes of complete binary trees: [tree, node, dimension] and [tree, node], with node 1 as root."""

    normals: np.ndarray
    thresholds: np.ndarray
    depth: int


def grow_forest(sample: np.ndarray, trees: int, leaf_rows: int, seed: int = 7) -> Forest:
    """Grow trees over unit vectors: each node splits at the median along a random direction."""
    random = np.random.default_rng(seed)
    depth = max(0, int(np.log2(max(len(sample), 1) / leaf_rows))) if len(sample) > leaf_rows else 0
    width = sample.shape[1] if sample.ndim == 2 else 0
    normals = random.standard_normal((trees, 1 << depth, width)).astype(np.float32)
    thresholds = np.zeros((trees, 1 << depth), np.float32)
    for tree in range(trees):
        node = np.ones(len(sample), np.int64)
        for level in range(depth):
            order = np.argsort(node, kind="stable")
            bounds = np.searchsorted(node[order], np.arange(1 << level, (2 << level) + 1))
            for split in range(1 << level, 2 << level):
                members = order[bounds[split - (1 << level)] : bounds[split - (1 << level) + 1]]
                along = sample[members] @ normals[tree, split]
                thresholds[tree, split] = np.median(along) if len(along) else 0
                node[members] = 2 * split + (along > thresholds[tree, split])
    return Forest(normals, thresholds, depth)


def leaves_of(forest: Forest, tree: int, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each unit vector in one tree."""
    node = np.ones(len(vectors), np.int64)
    for _ in range(forest.depth):
        node = 2 * node + (np.einsum("ij,ij->i", vectors, forest.normals[tree, node]) > forest.thresholds[tree, node])
    return node - (1 << forest.depth)


def search_forest(forest: Forest, query: np.ndarray, visits: int) -> list[tuple[int, int]]:
    """The first ``visits`` (tree, leaf) pairs that a shared best-first walk reaches from a unit vector."""
    margins = [(normals @ query - thresholds).tolist() for normals, thresholds in zip(forest.normals, forest.thresholds, strict=True)]
    first_leaf = 1 << forest.depth
    queue = [(0.0, tree, 1) for tree in range(len(margins))]
    found = []
    while queue and len(found) < visits:
        cost, tree, node = heapq.heappop(queue)
        while node < first_leaf:
            margin = margins[tree][node]
            heapq.heappush(queue, (cost + margin * margin, tree, 2 * node + (margin <= 0)))
            node = 2 * node + (margin > 0)
        found.append((tree, node - first_leaf))
    return found


def visits_needed(forest: Forest, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
    """Leaves to visit so that a search finds the share ``recall`` of the ``k`` nearest rows, measured within the sample.

    The neighbours of a row are nearer in the whole table than in a sample of it,
    and nearer ones are found sooner, so the table's recall is not below the sample's.
    """
    if forest.depth == 0 or len(sample) <= k:
        return len(forest.normals) << forest.depth
    leaves = np.stack([leaves_of(forest, tree, sample) for tree in range(len(forest.normals))])
    needed = []
    for query in range(0, len(sample), max(1, len(sample) // queries)):
        scores = sample @ sample[query]
        scores[query] = -np.inf
        nearest = np.argpartition(-scores, k)[:k]
        order = np.empty((len(leaves), 1 << forest.depth), np.int64)
        for place, found in enumerate(search_forest(forest, sample[query], order.size), 1):
            order[found] = place
        needed.append(order[np.arange(len(leaves))[:, None], leaves[:, nearest]].min(axis=0))
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def _units(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 4, leaf_rows: int = 64, sample_rows: int = 32_768, recall: float = 0.95
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` (both vec_id, embedding) by cosine.

    Returns query_id, rank, vec_id, score; equal scores go to the smaller
    vec_id, and a row is never its own neighbour. Rows without an id and vectors
    that are null, zero, or hold null or non-finite components take no part on
    either side. A vector shorter than others counts as if zeros followed. An id
    that several rows share is listed once, with the nearest of their vectors.

    The forest is fitted on at most about ``sample_rows`` vectors, and all rows
    are indexed. ``recall`` is the share of true neighbours to find: more cost
    more. Where visiting that many leaves would compare more rows than there
    are, a single tree is searched as a whole, which finds all neighbours. Rows
    with equal vectors are indexed once, with the ``k + 1`` smallest of their
    ids, which is all that a result can show of them.
    """
    spark = vectors.sparkSession

    def usable(frame: DataFrame) -> DataFrame:
        as_double = F.col("embedding").cast("array<double>")
        sound = ~F.exists(as_double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(as_double, lambda x: x != 0)
        return frame.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long").alias("vec_id"), as_double.alias("embedding"))

    lengths = usable(vectors).unionByName(usable(queries)).agg(F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("width"))
    width = lengths.first()["width"]
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    copies = usable(vectors).withColumn("embedding", filled).withColumn("_copy", F.dense_rank().over(alike)).where(F.col("_copy") <= k + 1)
    points = copies.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).select(F.col("ids")[0].alias("vec_id"), "ids", "embedding").checkpoint()
    asked = usable(queries).withColumn("embedding", filled)
    rows = points.count()
    sample = points.select("embedding").where(F.pmod(F.xxhash64("embedding"), F.lit(max(rows, 1))) < sample_rows).limit(2 * sample_rows).toPandas()["embedding"]
    fitted = _units(np.stack(sample.tolist())) if len(sample) else np.zeros((0, width), np.float32)
    forest = grow_forest(fitted, trees, leaf_rows)
    visits = visits_needed(forest, fitted, k, recall)
    if visits >= 1 << forest.depth:
        trees, visits = 1, 1 << forest.depth
        forest = Forest(forest.normals[:1], forest.thresholds[:1], forest.depth)
    level = min(forest.depth, max(BRANCH_LEVEL, int(np.ceil(np.log2(max(rows, 1) / BLOCK_ROWS)))))
    below = forest.depth - level

    def routed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            stacked = np.stack(frame["embedding"].tolist()) if len(frame) else np.zeros((0, 0))
            unit, packed = _units(stacked) if len(frame) else stacked, [vector.tobytes() for vector in stacked]
            for tree in range(trees if len(frame) else 0):
                leaves = leaves_of(forest, tree, unit)
                yield pd.DataFrame({"vec_id": frame["vec_id"], "ids": frame["ids"], "vector": packed, "tree": tree, "branch": leaves >> below, "leaf": leaves})

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for query_id, vector in zip(frame["vec_id"], frame["embedding"], strict=True):
                vector = np.asarray(vector, float)
                visited: dict[tuple[int, int], list[int]] = {}
                for tree, leaf in search_forest(forest, _units(vector[None, :])[0], visits):
                    visited.setdefault((tree, leaf >> below), []).append(leaf)
                yield pd.DataFrame({"query_id": query_id, "vector": vector.tobytes(), "tree": [t for t, _ in visited], "branch": [b for _, b in visited], "leaves": list(visited.values())})

    placed = points.mapInPandas(routed, "vec_id long, ids array<long>, vector binary, tree int, branch int, leaf int")
    visiting = asked.mapInPandas(searched, "query_id long, vector binary, tree int, branch int, leaves array<int>")
    # One row for each branch of the forest, whose size the sample bounds.
    row_blocks = placed.groupBy("tree", "branch").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
    query_blocks = visiting.groupBy("tree", "branch").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks"))
    blocks = F.broadcast(spark.createDataFrame(row_blocks.join(query_blocks, ["tree", "branch"]).toPandas().astype("int32"), "tree int, branch int, row_blocks int, query_blocks int"))

    def dealt(frame: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Put each row into one block of its own side and copy it to each block of the other side."""
        each = frame.join(blocks, ["tree", "branch"]).withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")))
        return each.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s").cast("long") - 1))).drop("row_blocks", "query_blocks")

    def reranked(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "ids": [], "score": []})
        points = points.sort_values(["leaf", "vec_id"], kind="stable")
        near, asked = (np.frombuffer(b"".join(frame["vector"]), float).reshape(len(frame), -1) for frame in (points, queries))
        near_norms, asked_norms = np.linalg.norm(near, axis=1), np.linalg.norm(asked, axis=1)
        visits = queries["leaves"].explode().astype("int64")
        visitors = pd.Series(np.repeat(np.arange(len(queries)), queries["leaves"].str.len())).groupby(visits.to_numpy()).agg(list)
        leaves, starts = np.unique(points["leaf"], return_index=True)
        met = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for leaf, start, end in zip(leaves, starts, [*starts[1:], len(points)], strict=True):
            if leaf in visitors.index:
                who = np.array(visitors[leaf])
                scores = (asked[who] @ near[start:end].T) / asked_norms[who, None] / near_norms[None, start:end]
                best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                met.append((np.repeat(who, best.shape[1]), start + best.ravel(), np.take_along_axis(scores, best, 1).ravel()))
        query, row, score = (np.concatenate(part) for part in zip(*met, strict=True))
        order = np.lexsort((points["vec_id"].to_numpy()[row], -score, query))
        kept = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) <= k]
        taken = points.iloc[row[kept]]
        return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[query[kept]], "vec_id": taken["vec_id"].to_numpy(), "ids": taken["ids"].to_numpy(), "score": score[kept]})

    keys = ["tree", "branch", "row_block", "query_block"]
    pairs = (
        dealt(placed, "vec_id", "row_block", "query_block")
        .groupBy(*keys)
        .cogroup(dealt(visiting, "query_id", "query_block", "row_block").groupBy(*keys))
        .applyInPandas(reranked, "query_id long, vec_id long, ids array<long>, score double")
    )
    each = pairs.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    found = each.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
