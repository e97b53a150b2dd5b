"""Nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is put into one of
its leaves.  A query walks the tree best bin first: a priority queue holds the
branches seen so far by their distance, and the nearest one is opened next, so
leaves come out in the order in which they promise neighbours.

How many leaves to visit is calibrated: for a few vectors the true neighbours
are found by comparing them with all others, and visits are widened until the
leaves hold the wanted share of those neighbours.

Equal vectors are searched once.  Of equal candidates only the first few by id
can ever be among the nearest, so the others take no part.  Leaves are split
into blocks of bounded size, each compared with blocks of queries.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvestats.session import cut_lineage

NEIGHBOURS = 10
# Vectors the tree is fitted on, and those whose true neighbours calibrate it.
FIT_ROWS, CALIBRATION_ROWS = 20_000, 100
BRANCHES, LEAF_ROWS = 8, 250
WANTED_RECALL = 0.98
# Vectors and queries compared in one task at a time.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000


@dataclass
class Node:
    centres: np.ndarray
    children: list[int | Node]


class VectorTree:
    """A tree of k-means centres; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaf_rows: int):
        self.leaves = 0
        self._random = np.random.default_rng(11)
        self.root = self._grow(sample, max(leaf_rows, 2))

    def _grow(self, rows: np.ndarray, leaf_rows: int) -> int | Node:
        if len(rows) > leaf_rows:
            centres = self._means(rows, min(BRANCHES, -(-len(rows) // leaf_rows)))
            nearest = _squared(rows, centres).argmin(axis=1)
            if len(np.unique(nearest)) > 1:
                return Node(centres, [self._grow(rows[nearest == i], leaf_rows) for i in range(len(centres))])
        self.leaves += 1
        return self.leaves - 1

    def _means(self, rows: np.ndarray, k: int) -> np.ndarray:
        centres = rows[self._random.choice(len(rows), k, replace=False)]
        for _ in range(12):
            nearest = _squared(rows, centres).argmin(axis=1)
            centres = np.array([rows[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i]
                                for i in range(k)])
        return centres

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        found = np.zeros(len(vectors), np.int64)
        open_nodes = [(self.root, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if isinstance(node, int):
                found[rows] = node
            elif len(rows):
                nearest = _squared(vectors[rows], node.centres).argmin(axis=1)
                open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(node.children)]
        return found

    def visit(self, vector: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves, best bin first."""
        queue: list[tuple[float, int, int | Node]] = [(0.0, 0, self.root)]
        found, seen = [], 1
        while queue and len(found) < leaves:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                found.append(node)
                continue
            for distance, child in zip(_squared(vector[None], node.centres)[0].tolist(), node.children):
                heapq.heappush(queue, (distance, seen, child))
                seen += 1
        return found


def _squared(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)[None]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and distances of each query's ``k`` nearest; ties go to the
    smaller id."""
    for query in queries:
        distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
        near = np.arange(len(ids))
        if len(ids) > k:
            near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        near = near[np.lexsort((ids[near], distance[near]))[:k]]
        yield near, distance[near]


def _usable(vector: Column) -> Column:
    """Neither null nor all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _true_leaves(candidates: DataFrame, tree: VectorTree, queries: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Leaves that hold the true ``k`` nearest vectors of a few queries."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, ids = _matrix(batch["vector"]), batch["vec_id"].to_numpy()
            leaves = tree.leaf_of(vectors)
            for number, (near, distance) in enumerate(_nearest(queries, ids, vectors, k)):
                yield pa.RecordBatch.from_pydict({"query": pa.array([number] * len(near), pa.int32()),
                                                  "vec_id": ids[near], "leaf": leaves[near], "score": distance})

    found = candidates.mapInArrow(compare, "query int, vec_id long, leaf long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    return [(r.query, r.leaf) for r in found.withColumn("rank", rank).filter(F.col("rank") <= k).collect()]


def _visits_needed(tree: VectorTree, queries: np.ndarray, truth: list[tuple[int, int]]) -> int:
    """Widen visits until the leaves hold ``WANTED_RECALL`` of the truth."""
    order = [{leaf: i for i, leaf in enumerate(tree.visit(q, tree.leaves), 1)} for q in queries]
    needed = np.sort([order[query][leaf] for query, leaf in truth])
    return int(needed[min(math.ceil(WANTED_RECALL * len(needed)), len(needed)) - 1])


def _search(candidates: DataFrame, queries: DataFrame, tree: VectorTree, visits: int, k: int) -> DataFrame:
    """The ``k`` nearest candidates of each query within its leaves, and others.

    The first leaf of a query gives a distance that its neighbours cannot
    exceed, so the other leaves return only vectors within it.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(_matrix(batch["vector"])) if batch.num_rows else np.empty(0, np.int64)
            yield batch.append_column("leaf", pa.array(leaf, pa.int64()))

    def visit(leaves: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = [tree.visit(v, leaves) for v in _matrix(batch["vector"])] if batch.num_rows else []
                yield batch.append_column("leaves", pa.array(own, pa.list_(pa.int64())))
        return run

    def compare(keys, own: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if own.num_rows and asked.num_rows:
            ids = own["vec_id"].to_numpy()
            found = _nearest(_matrix(asked["vector"]), ids, _matrix(own["vector"]), k)
            rows = [(query, i, d)
                    for query, bound, (near, distance) in zip(asked["query"].to_pylist(), asked["bound"].to_pylist(), found)
                    for i, d in zip(ids[near].tolist(), distance.tolist()) if d <= bound]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3,
                                                                   [pa.int64(), pa.int64(), pa.float64()])],
                                    names=["query", "vec_id", "score"])

    held = cut_lineage(candidates.mapInArrow(place, "vec_id long, vector array<float>, leaf long"), "vector_leaves")
    def compared(queries: DataFrame, leaves: int) -> DataFrame:
        asked = cut_lineage(
            queries.select("query", "vector", "bound")
            .mapInArrow(visit(leaves), "query long, vector array<float>, bound double, leaves array<long>")
            .select("query", "vector", "bound", F.explode("leaves").alias("leaf")), "leaf_visits")
        # One row per leaf: in how many blocks its vectors and its queries come.
        grid = (
            held.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("rows"))
            .join(asked.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("columns")), "leaf")
        )

        def dealt(table: DataFrame, key: str, own: str, other: str) -> DataFrame:
            block = F.pmod(F.xxhash64(key), F.col(own)).alias(own[:3])
            every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other[:3])
            return table.join(grid, "leaf").select(*table.columns, block, every)

        vectors = dealt(held, "vec_id", "rows", "columns").groupBy("leaf", "row", "col")
        visiting = dealt(asked, "query", "columns", "rows").groupBy("leaf", "row", "col")
        return vectors.cogroup(visiting).applyInArrow(compare, "query long, vec_id long, score double")

    unbounded = F.lit(float("inf"))
    near = compared(queries.withColumn("bound", unbounded), 1).groupBy("query").agg(
        F.when(F.count(F.lit(1)) >= k, F.max("score")).alias("bound"))
    return compared(queries.join(cut_lineage(near, "bounds"), "query", "left").withColumn(
        "bound", F.coalesce("bound", unbounded)), visits)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest vectors, by Euclidean distance, of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition
    on ``vec_id`` that picks the queries, which are compared with every row
    but their own.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (the distance in double precision); ties go to the smaller
    vec_id.  Vectors that are null, all zero or hold null or non-finite
    components take no part, nor do rows without a vec_id or whose vector
    differs in length from most.  Of rows sharing a vec_id the one with
    the smallest vector counts.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"))
    usable = usable.filter(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    usable = cut_lineage(usable, "vectors")
    most = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not most:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n, usable = most["count"], usable.filter(F.size("vector") == most.length)

    # Of equal vectors, only the first k + 1 by id can be anybody's nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = usable.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    sample = _matrix(usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).toArrow()["vector"])
    tree = VectorTree(np.unique(sample, axis=0), LEAF_ROWS * len(sample) // n)
    tried = sample[:CALIBRATION_ROWS]
    visits = _visits_needed(tree, tried, _true_leaves(candidates, tree, tried, k + 1))

    asked = usable.filter(queries)
    distinct = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    found = cut_lineage(_search(candidates, distinct.select("query", "vector"), tree, visits, k + 1), "neighbours")
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    first = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1).drop("place")
    named = asked.join(distinct, "vector").select(F.col("vec_id").alias("query_id"), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        named.join(first, "query").filter("vec_id <> query_id")
        .withColumn("rank", rank).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
