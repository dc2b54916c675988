"""Approximate nearest neighbours by a forest of random-projection trees.

The trees' splits are fitted to a bounded sample; every vector is then filed under
one leaf of each tree.  A query walks all trees through one priority queue, so
that it opens next whichever leaf lies closest behind a split, in any tree.  The
vectors of the leaves that it opens are ranked by their exact inner product.
Vectors get one more component that evens out their lengths, which makes the
largest inner product the nearest point for the trees.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terravigil.llm.shared import materialise

NEIGHBOURS = 20
#: Vectors that the splits are fitted to at most.
MAX_SAMPLE = 20_000
TREES, DEPTH = 4, 7
#: Leaves that a query opens, of TREES * 2**DEPTH.  Vectors without any clusters need this
#: many for a recall above 0.9; clustered ones find the same with fewer.
OPEN_LEAVES = 160
BLOCK_VECTORS = 4096

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class Tree:
    """Splits in heap order: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, points: np.ndarray, rng: np.random.Generator):
        inner = 2**DEPTH - 1
        self.normals = np.zeros((inner, points.shape[1]))
        self.cuts = np.full(inner, np.inf)  # points that no split parts all go left
        rows = {0: np.arange(len(points))}
        for node in range(inner):
            own = rows.pop(node)
            right = np.zeros(len(own), bool)
            if len(own) > 1:
                first, second = points[rng.choice(own, 2, replace=False)]
                if (first != second).any():
                    self.normals[node] = (first - second) / np.linalg.norm(first - second)
                    along = points[own] @ self.normals[node]
                    self.cuts[node] = np.median(along)
                    right = along > self.cuts[node]
            rows[2 * node + 1], rows[2 * node + 2] = own[~right], own[right]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", points, self.normals[node]) > self.cuts[node])
        return node


def open_leaves(trees: list[Tree], query: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
    """The ``count`` leaves (tree, node) nearest to the query over all trees."""
    offsets = [tree.normals @ query - tree.cuts for tree in trees]
    queue = [(0.0, number, 0) for number in range(len(trees))]
    while queue and count:
        behind, number, node = heapq.heappop(queue)
        while node < len(offsets[number]):
            offset = offsets[number][node]
            near, far = (2 * node + 2, 2 * node + 1) if offset > 0 else (2 * node + 1, 2 * node + 2)
            if np.isfinite(offset):
                heapq.heappush(queue, (max(behind, abs(offset)), number, far))
            node = near
        count -= 1
        yield number, node


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction: no null, NaN or infinite component, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def nearest(vectors: DataFrame, every: int = 20, k: int = NEIGHBOURS, opened: int = OPEN_LEAVES) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Queries are the rows whose ``vec_id`` is a multiple of ``every``; their own row is no
    candidate.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``.  Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do those of another length than most.  Repeated
    rows of a ``vec_id`` count once.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors)
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    shape = vectors.agg(F.mode(F.size("embedding"), deterministic=True), F.max(squares)).first()
    size, longest = shape[0] or 1, shape[1] or 0.0
    vectors = vectors.where(F.size("embedding") == size)
    sample = np.array([row[0] for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_SAMPLE)
                       .select("embedding").collect()]).reshape(-1, size)

    def levelled(points: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0))
        return np.column_stack([points, rest])

    def stretched(query: np.ndarray) -> np.ndarray:
        """A query as long as the longest vector: its length changes no order, but the splits are fitted to such points."""
        return query * np.sqrt(longest / (query**2).sum())

    rng = np.random.default_rng(7)
    forest = spark.sparkContext.broadcast([Tree(levelled(sample), rng) for _ in range(TREES)])
    schema = pa.schema([("tree", pa.int32()), ("leaf", pa.int64()), ("vec_id", pa.int64()),
                        ("embedding", pa.list_(pa.float64()))])

    def filed(batches: Iterator[pa.RecordBatch], queries: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            points = batch.column(1).flatten().to_numpy().reshape(len(ids), size)
            if queries:
                places = [(tree, leaf, row) for row, point in enumerate(points)
                          for tree, leaf in open_leaves(forest.value, np.append(stretched(point), 0.0), opened)]
            else:
                places = [(number, leaf, row) for number, tree in enumerate(forest.value)
                          for row, leaf in enumerate(tree.leaves(levelled(points)))]
            for at in range(0, len(places), 10_000):
                trees, leaves, rows = map(np.array, zip(*places[at:at + 10_000]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trees, pa.int32()), pa.array(leaves), pa.array(ids[rows]),
                     pa.array(list(points[rows]), pa.list_(pa.float64()))], schema=schema)

    ddl = "tree int, leaf long, vec_id long, embedding array<double>"
    index = materialise(vectors.mapInArrow(lambda batches: filed(batches, False), ddl), "forest-index")
    queries = vectors.where(F.col("vec_id") % every == 0).mapInArrow(lambda batches: filed(batches, True), ddl)
    # At most TREES * 2**DEPTH rows.  Large leaves are searched in several blocks.
    blocks = F.broadcast(index.groupBy("tree", "leaf").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("blocks")))
    rows = (index.join(blocks, ["tree", "leaf"]).select(
        "tree", "leaf", F.pmod(F.xxhash64("vec_id", F.lit(3)), "blocks").alias("block"), F.lit(0).alias("side"),
        "vec_id", "embedding")
        .union(queries.join(blocks, ["tree", "leaf"]).select(
            "tree", "leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            F.lit(1).alias("side"), "vec_id", "embedding")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flat() -> Iterator[tuple]:
            for batch in batches:
                points = batch.column(5).flatten().to_numpy().reshape(batch.num_rows, size)
                yield from zip(*(column.to_pylist() for column in batch.columns[:5]), points)

        for _, found in groupby(flat(), key=lambda row: row[:3]):
            sides: tuple[list, list] = ([], [])
            for row in found:
                sides[row[3]].append(row[4:])
            if not sides[0] or not sides[1]:
                continue
            ids, points = np.array([row[0] for row in sides[0]]), np.stack([row[1] for row in sides[0]])
            out = []
            for at in range(0, len(sides[1]), 256):
                part = sides[1][at:at + 256]
                rough = np.stack([row[1] for row in part]) @ points.T
                for (query_id, query), scores in zip(part, rough):
                    scores[ids == query_id] = -np.inf
                    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    # Sums in one fixed order, so that equal vectors tie exactly.
                    near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(longest))) & np.isfinite(scores))
                    exact = (points[near] * query).sum(axis=1)
                    top = best(exact, ids[near], k)
                    out.append((np.full(len(top), query_id), ids[near][top], exact[top]))
            yield pa.RecordBatch.from_arrays([np.concatenate(column) for column in zip(*out)], schema=FOUND)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (rows.repartition("tree", "leaf", "block").sortWithinPartitions("tree", "leaf", "block", "side")
            .mapInArrow(search, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
