"""Exact top-k search by inner product with KD-trees.

Candidates are dealt into shards, and each shard is cut by medians into a tree
whose nodes keep tight bounding boxes. The largest product a query can have
with anything in a box follows from the box's corners. A query walks down from
the root, always opening the node with the best bound next, and stops when that
bound is below its k-th best score so far; what lies under the nodes left over
is never looked at. Each query first searches one shard; the k-th score found
there goes with it to all the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import read_table
from tallyhouse.llm.vectors import matrix, usable_vectors
from tallyhouse.session import written

SHARD_ROWS = 16384
QUERY_ROWS = 4096
LEAF_ROWS = 128


@dataclass
class Tree:
    """Rows in leaf order, where each node's rows begin and end, and every node's box. Node 0 is the root."""

    order: np.ndarray
    spans: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list[int]  # the first of a node's two neighbouring children; -1 for a leaf

    def bounds(self, first: int, last: int, up: np.ndarray, down: np.ndarray) -> list[float]:
        """The largest product with anything in each box from ``first`` to before ``last``, for a query's positive and negative parts."""
        return (self.high[first:last] @ up + self.low[first:last] @ down).tolist()


def build_tree(points: np.ndarray) -> Tree:
    """Split at the median of the widest dimension until a node has ``LEAF_ROWS`` rows."""
    order, spans, children = np.arange(len(points)), [(0, len(points))], []
    low, high = [], []
    for a, b in spans:  # grows while it is read
        part = points[order[a:b]]
        low.append(part.min(axis=0))
        high.append(part.max(axis=0))
        wide = (high[-1] - low[-1]).argmax() if part.shape[1] else 0
        if b - a <= LEAF_ROWS or not part.shape[1] or low[-1][wide] == high[-1][wide]:
            children.append(-1)
            continue
        middle = (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(part[:, wide], middle)]
        children.append(len(spans))
        spans += [(a, a + middle), (a + middle, b)]
    return Tree(order, np.array(spans), np.array(low), np.array(high), children)


def search_tree(tree: Tree, points: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the query's k best rows that score at least ``least``; ties go to the smaller id."""
    up, down = np.maximum(query, 0), np.minimum(query, 0)
    best_ids, best = np.empty(0, np.int64), np.empty(0, points.dtype)
    waiting = [(-tree.bounds(0, 1, up, down)[0], 0)]
    while waiting and -waiting[0][0] >= least:
        node = heappop(waiting)[1]
        first = tree.children[node]
        if first >= 0:
            for child, bound in enumerate(tree.bounds(first, first + 2, up, down), first):
                if bound >= least:
                    heappush(waiting, (-bound, child))
            continue
        rows = tree.order[slice(*tree.spans[node])]
        scores = points[rows] @ query
        there = (scores >= least) & (ids[rows] != query_id)
        if not there.any():
            continue
        best_ids, best = np.concatenate([best_ids, ids[rows[there]]]), np.concatenate([best, scores[there]])
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
        if len(best) == k:
            least = max(least, best[-1])
    return best_ids, best


def top_k_products(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best candidates but itself, by integer inner product.

    Both frames are (id, vec array<long>) with one row per id and vectors of
    one length. Queries with fewer candidates get all of them.
    """
    shards = 1 + candidates.count() // SHARD_ROWS
    parts = 1 + queries.count() // QUERY_ROWS
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int")
    numbers = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    placed = candidates.withColumn("shard", shard).withColumn("part", F.explode(numbers(parts)))
    queries = queries.toDF("id", "vec").withColumn("own", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(shards)).cast("int")).withColumn("part", part)
    schema = "query_id long, vec_id long, score long"

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if rows.num_rows and wanted.num_rows:
            points, sought = matrix(rows["vec"]), matrix(wanted["vec"])
            largest = max(np.abs(points).max(initial=0), np.abs(sought).max(initial=0))
            if float(largest) ** 2 * max(1, points.shape[1]) < 2**53:  # then doubles are exact, and faster
                points, sought = points.astype(np.float64), sought.astype(np.float64)
            tree, ids = build_tree(points), rows["id"].to_numpy()
            for query, query_id, least in zip(sought, wanted["id"].to_pylist(), wanted["least"].to_pylist()):
                best, scores = search_tree(tree, points, ids, query, query_id, k, -np.inf if least is None else least)
                found.append((np.full(len(best), query_id), best, scores.astype(np.int64)))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))

    def searched(asked: DataFrame) -> DataFrame:
        asked = asked.toDF(*asked.columns)  # columns of its own, though both sides may come from one table
        return placed.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(search, schema)

    first = written(searched(queries.select("id", "vec", F.lit(None).cast("long").alias("least"), F.col("own").alias("shard"), "part")), "first-shard")
    kth = first.groupBy("query_id").agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
    others = queries.join(kth, queries["id"] == kth["query_id"], "left").withColumn("shard", F.explode(numbers(shards))).where("shard <> own")
    rest = searched(others.select("id", "vec", F.col("score").alias("least"), "shard", "part"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_k_vectors(vectors: DataFrame, k: int = 10, every: int = 100, scale: int = 1024) -> DataFrame:
    """Search for the vectors whose id is a multiple of ``every`` among all vectors.

    Components become ``floor(scale * x)``, and their products must fit a
    long. Vectors that are null or hold null or non-finite components take no
    part; see ``usable_vectors`` for repeated ids and unequal lengths.
    """
    whole = usable_vectors(vectors).select("id", F.transform("vec", lambda x: F.floor(x * scale).cast("long")).alias("vec"))
    whole = written(whole, "whole-vectors")
    return top_k_products(whole, whole.where(F.col("id") % every == 0), k)


def top_k_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_k_vectors(read_table(spark, source_dir, "embeddings"))
