"""Nearest neighbours by stable random projections: look near in few dimensions, verify in all of them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import read_table, stored

#: Even, so that the chi-square distribution has a closed form.
DIMENSIONS = 8
SAMPLE = 20_000
CELL = 2_000
QUERIES = 50_000
STEP = 64


def chi_square_quantile(p: float, dimensions: int = DIMENSIONS) -> float:
    """Value that a chi-square variable with an even number of degrees of freedom stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if 1 - above < p else (low, x)
    return high


class ProjectionTree:
    """A kd-tree over vectors projected onto ``DIMENSIONS`` Gaussian directions.

    The squared distance of two projections, divided by that of the vectors, is
    chi-square distributed. The tree is fitted on a sample; every vector then has a cell.
    """

    def __init__(self, sample: np.ndarray, cells: int, seed: int = 0) -> None:
        self.directions = np.random.default_rng(seed).standard_normal((sample.shape[1], DIMENSIONS))
        self.splits: list[tuple[int, float, int, int]] = []
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        everything = np.full(DIMENSIONS, np.inf)
        self.root = self._grow(self.project(sample), cells, -everything, everything)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions

    def _grow(self, points: np.ndarray, cells: int, low: np.ndarray, high: np.ndarray) -> int:
        """Number of the inner node, or -1 minus the number of the cell."""
        axis = int(np.ptp(points, axis=0).argmax()) if len(points) else 0
        cut = float(np.median(points[:, axis])) if len(points) else 0.0
        left = points[:, axis] < cut if len(points) else np.zeros(0, bool)
        if cells < 2 or not left.any():
            self.low.append(low)
            self.high.append(high)
            return -len(self.low)
        node = len(self.splits)
        self.splits.append((axis, cut, 0, 0))
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = cut
        self.splits[node] = (axis, cut, self._grow(points[left], cells // 2, low, below), self._grow(points[~left], cells - cells // 2, above, high))
        return node

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        points, at = self.project(vectors), np.full(len(vectors), self.root)
        while (inner := at >= 0).any():
            for node in np.unique(at[inner]):
                axis, cut, left, right = self.splits[node]
                here = at == node
                at[here] = np.where(points[here, axis] < cut, left, right)
        return -at - 1

    def near(self, vector: np.ndarray, radius: float) -> np.ndarray:
        """Cells that reach within ``radius`` of the projected vector."""
        point = self.project(vector)
        gap = np.maximum(0, np.maximum(np.array(self.low) - point, point - np.array(self.high)))
        return np.flatnonzero((gap**2).sum(axis=1) <= radius**2)


def _matrix(vectors: pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1) if len(vectors) else np.empty((0, 1))


def _search(tree: ProjectionTree, k: int, limit: float) -> Callable[[pa.Table], pa.Table]:
    def search(table: pa.Table) -> pa.Table:
        asks = table.column("ask").to_numpy()
        ids, vectors, bounds = table.column("id").to_numpy(), _matrix(table.column("vector")), table.column("bound").to_numpy()
        known, points, known_ids = vectors[~asks], tree.project(vectors[~asks]), ids[~asks]
        out: list[tuple[int, int, float]] = []
        for query, vector, bound in zip(ids[asks], vectors[asks], bounds[asks]):
            projected = ((points - tree.project(vector)) ** 2).sum(axis=1)
            order = np.argsort(projected)
            order = order[known_ids[order] != query]
            best = np.empty(0), np.empty(0, np.int64)
            for at in range(0, len(order), STEP):
                # The chi-square test: a vector closer than the k-th so far would hardly be projected this far away.
                if projected[order[at]] > limit * bound**2:
                    break
                some = order[at : at + STEP]
                distance = np.concatenate([best[0], np.sqrt(((known[some] - vector) ** 2).sum(axis=1))])
                found = np.concatenate([best[1], known_ids[some]])
                first = np.lexsort((found, distance))[:k]
                best = distance[first], found[first]
                if len(first) == k:
                    bound = min(bound, best[0][-1])
            out += [(query, i, d) for d, i in zip(*best)]
        return pa.table({n: pa.array([r[i] for r in out], t) for i, (n, t) in enumerate({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}.items())})

    return search


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, confidence: float = 0.99) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (``vec_id``, ``embedding`` of one length) to each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance; ties go to the smaller id. Vectors that are null, zero or hold null or
    non-finite numbers take no part. Each true neighbour is missed with a
    probability of at most ``1 - confidence``.

    The kd-tree is fitted on up to ``SAMPLE`` vectors and indexes all. A query first
    searches its own cell; the distance of the k-th hit tells which other cells can
    hold nearer ones. Of equal vectors only the ``k + 1`` smallest ids can be among
    the nearest of any query, so the others needn't be searched. Large cells and large query sets are dealt into blocks.
    """
    spark = vectors.sparkSession
    usable = vectors.where(_usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("ask"))
    copies = Window.partitionBy("vector").orderBy("id")
    rows = usable.where("id is not null").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")
    size = max(1, rows.count())
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE / size)).select("vector").limit(2 * SAMPLE).toArrow()
    drawn = _matrix(sample.column("vector")) if sample.num_rows else _matrix(rows.select("vector").limit(1).toArrow().column("vector"))
    tree = ProjectionTree(drawn, min(size // CELL + 1, SAMPLE // 8))
    limit = chi_square_quantile(confidence)
    shared = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def cell(batch: pa.Array) -> pa.Array:
        return pa.array(shared.value.cells(_matrix(batch)) if len(batch) else [], pa.int32())

    @F.arrow_udf("array<int>")
    def other_cells(batch: pa.Array, home: pa.Array, bounds: pa.Array) -> pa.Array:
        near = [shared.value.near(v, math.sqrt(limit) * b) for v, b in zip(_matrix(batch), bounds.to_pylist())]
        return pa.array([n[n != h].tolist() for n, h in zip(near, home.to_pylist())], pa.list_(pa.int32()))

    indexed = stored(rows.withColumn("cell", cell("vector")), "indexed-vectors")
    sizes = stored(indexed.groupBy("cell").agg(F.ceil(F.count("*") / (4 * CELL)).cast("int").alias("blocks")), "cells")
    queries = stored(usable.where("ask and id is not null").select("id", "vector", cell("vector").alias("cell"), F.lit(math.inf).alias("bound")), "queries")
    parts = max(1, math.ceil(queries.count() / QUERIES))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    data = indexed.join(sizes, "cell").select(
        "cell", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        "id", "vector", F.lit(0.0).alias("bound"), F.lit(False).alias("ask"),
    )

    def searched(asked: DataFrame) -> DataFrame:
        asked = asked.join(sizes, "cell").select(
            "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), part.alias("part"), "id", "vector", "bound", F.lit(True).alias("ask")
        )
        return asked.union(data).groupBy("cell", "block", "part").applyInArrow(_search(tree, k, limit), "query_id long, vec_id long, score double")

    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    at_home = stored(searched(queries).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k), "home-neighbours")
    bounds = at_home.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("found"))
    wider = queries.join(bounds, "id", "left").withColumn("bound", F.coalesce("found", "bound")).drop("found")
    elsewhere = searched(wider.withColumn("cell", F.explode(other_cells("vector", "cell", "bound"))))
    every = at_home.select("query_id", "vec_id", "score").union(elsewhere)
    return every.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
