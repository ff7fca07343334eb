"""Nearest vectors by inner product, from a forest of random-projection trees.

Each tree halves the space again and again between two random vectors of a sample. All
trees of a query share one priority queue: the leaf whose splits the query misses least
comes next, from whichever tree. Candidates in the first leaves of the queue are ranked by
their exact inner products.

How deep the trees are and how many leaves a query visits is measured on the sample: the
trees are as deep as they can be while a bounded number of leaves still holds the wanted share
of the nearest vectors. Vectors with clusters get deep trees with small leaves. Vectors
without any get shallow ones, and each query then meets most of the table.

The trees are fitted to a sample of bounded size, but every vector is indexed. Queries meet
candidates leaf by leaf; a large leaf is cut into blocks of candidates and of queries, and each
task returns only the best of its block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import materialize

NEIGHBOURS = 20
TREES = 8
SAMPLE = 20_000
LEAF_ROWS = 800
#: A leaf of a tree keeps at least this many vectors of the sample.
LEAF_SAMPLE = 16
#: Most leaves that a query visits. It gets its best of each, so this bounds the rows of a query.
VISITS = 32
BLOCK_ROWS = 10_000
#: Share of the nearest vectors that should be found, and the queries that it is measured with.
RECALL = 0.96
TRIALS = 400


@dataclass
class Forest:
    directions: np.ndarray  # tree, node, dimension; node k has the children 2k+1 and 2k+2
    limits: np.ndarray  # tree, node
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.empty((len(vectors), len(self.directions)), dtype=np.int64)
        for tree, (directions, limits) in enumerate(zip(self.directions, self.limits)):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, directions[node]) > limits[node])
            out[:, tree] = node
        return out

    def search(self, vector: np.ndarray, visits: int) -> list[tuple[int, int]]:
        """The first ``visits`` leaves, each with its tree, in the order of the shared queue."""
        margins = self.directions @ vector - self.limits
        queue = [(0.0, tree, 0) for tree in range(len(self.directions))]
        inner, found = len(self.limits[0]), []
        while queue and len(found) < visits:
            missed, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = margins[tree, node]
                near = 2 * node + 1 + int(margin > 0)
                heapq.heappush(queue, (max(missed, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            found.append((tree, node))
        return found

    def cut(self, depth: int) -> Forest:
        """The same trees with no more than ``depth`` splits above a leaf."""
        inner = 2 ** depth - 1
        return Forest(self.directions[:, :inner], self.limits[:, :inner], depth)


def fit_forest(sample: np.ndarray, rows: int, trees: int = TREES, seed: int = 5) -> Forest:
    """Trees over a sample, with leaves for ``rows`` vectors as far as the sample allows."""
    rng = np.random.default_rng(seed)
    leaves = min(rows / LEAF_ROWS, len(sample) / LEAF_SAMPLE)
    depth = max(0, int(np.ceil(np.log2(max(leaves, 1)))))
    inner = 2 ** depth - 1
    forest = Forest(np.zeros((trees, inner, sample.shape[1])), np.zeros((trees, inner)), depth)
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(inner):
            own = members.pop(node)
            if len(own) > 1:
                a, b = sample[rng.choice(own, 2, replace=False)]
                forest.directions[tree, node] = (a - b) / (np.linalg.norm(a - b) or 1)
            along = sample[own] @ forest.directions[tree, node]
            forest.limits[tree, node] = np.median(along) if len(own) else 0
            right = along > forest.limits[tree, node]
            members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
    return forest


def tuned_forest(sample: np.ndarray, rows: int, k: int, recall: float) -> tuple[Forest, int]:
    """The deepest trees whose first VISITS leaves hold enough of the nearest, and the visits that takes.

    Measured on up to TRIALS vectors of the sample, each searching for its ``k`` nearest of the sample.
    """
    forest = fit_forest(sample, rows)
    asked = np.arange(min(TRIALS, len(sample)))
    scores = sample[asked] @ sample.T
    scores[asked, asked] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    for depth in range(forest.depth, 0, -1):
        shallow = forest.cut(depth)
        leaves = shallow.leaves(sample)
        needed = []
        for query, near in zip(asked, nearest):
            place = np.full((len(forest.directions), 2 ** (depth + 1)), VISITS + 1)
            for visit, leaf in enumerate(shallow.search(sample[query], VISITS), 1):
                place[leaf] = visit
            needed.append(place[np.arange(len(place)), leaves[near]].min(axis=1))
        visits = int(np.quantile(np.concatenate(needed), recall, method="higher"))
        if visits <= VISITS:
            return shallow, visits
    return forest.cut(0), 1


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best_of_block(k: int):
    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and rows.num_rows:
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            asked, wanted = queries["query_id"].to_numpy(), _matrix(queries["vector"])
            for low in range(0, len(asked), 256):
                scores = wanted[low:low + 256] @ vectors.T
                for query, vector, near in zip(asked[low:low + 256], wanted[low:low + 256], scores):
                    near[ids == query] = -np.inf
                    cut = np.partition(near, len(near) - k)[len(near) - k] if len(near) > k else -np.inf
                    some = np.flatnonzero((near >= cut - 1e-9 * (1 + abs(cut))) & (near > -np.inf) if cut > -np.inf else near > -np.inf)
                    exact = (vectors[some] * vector).sum(axis=1)  # the same sum in whatever block
                    first = np.lexsort((ids[some], -exact))[:k]
                    out.append((np.full(len(first), query), ids[some][first], exact[first]))
        columns = [np.concatenate([x[c] for x in out]) if out else [] for c in range(3)]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    return best


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, id_col: str = "vec_id",
                    vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest vectors found.

    About ``recall`` of the true nearest are found; the rest of the ``k`` are next best.
    Queries are the rows for which ``queries`` holds. Candidates are all other ids; a vector
    is never its own neighbour. Equal scores go by the smaller id, and a repeated id counts once
    with its best score. Vectors that are null, zero, empty, of another length than the
    sample's or have a null or non-finite component take no part, nor do rows without an
    id. Other columns are ignored.
    """
    values = F.col(vector_col).cast("array<double>")
    usable = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), values.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked")
    ).where(F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
            & F.exists("vector", lambda v: v != 0))
    sample = usable.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).toArrow()
    schema = "query_id long, vec_id long, score double"
    spark = vectors.sparkSession
    if sample.num_rows == 0:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = np.array([len(v) for v in sample["vector"].to_pylist()])
    length = int(np.bincount(lengths).argmax())
    usable = usable.where(F.size("vector") == length)
    total = usable.count()
    forest, visits = tuned_forest(_matrix(sample["vector"].filter(pa.array(lengths == length))), total, k, recall)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaves(_matrix(batch["vector"]))
                yield pa.record_batch([*batch.columns, pa.array(list(leaves))], [*batch.schema.names, "leaves"])

    indexed = materialize(usable.mapInArrow(index, "vec_id long, vector array<double>, asked boolean, leaves array<long>"))
    entries = indexed.select("vec_id", "vector", F.posexplode("leaves").alias("tree", "leaf"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [forest.search(vector, visits) for vector in _matrix(batch["vector"])]
                row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                tree, leaf = np.array([x for f in found for x in f]).T
                yield pa.record_batch([batch["vec_id"].take(row), batch["vector"].take(row), pa.array(tree.astype(np.int32)),
                                       pa.array(leaf)], ["query_id", "vector", "tree", "leaf"])

    asked = indexed.where("asked").select("vec_id", "vector").mapInArrow(
        visit, "query_id long, vector array<double>, tree int, leaf long")

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        """How many blocks the rows of each leaf take; there are never more leaves than the sample allows."""
        return frame.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))

    sizes = F.broadcast(materialize(blocks(entries, "blocks").join(blocks(asked, "parts"), ["tree", "leaf"])))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    one = lambda key, n: F.pmod(F.xxhash64(key), F.col(n))
    keys = ["tree", "leaf", "block", "part"]
    asked = asked.join(sizes, ["tree", "leaf"]).select(
        "query_id", "vector", "tree", "leaf", every("blocks").alias("block"), one("query_id", "parts").alias("part"))
    entries = entries.join(sizes, ["tree", "leaf"]).select(
        "vec_id", "vector", "tree", "leaf", one("vec_id", "blocks").alias("block"), every("parts").alias("part"))
    near = (asked.groupBy(*keys).cogroup(entries.groupBy(*keys))
            .applyInArrow(_best_of_block(k), schema)
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
