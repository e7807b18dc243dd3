"""Nearest vectors, searched in a few stable random projections.

Every vector is projected to ``DIMENSIONS`` coordinates with a fixed Gaussian
matrix.  For a point at distance ``d`` from a query, the squared projected
distance divided by ``d`` squared follows a chi-square distribution.  So a
query takes the points in order of projected distance, measures the true
distances, and stops once a point as near as its current ``k``-th neighbour
would, by that distribution, already have turned up.

The projected space is cut twice by kd-trees: into shards that Spark
distributes, and into small cells inside each shard.  A query first searches
its own shard; the bound found there and the same stopping test then name the
other shards it must visit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterbalance.session import stage

DIMENSIONS = 8          # of the projected space; even, see ``chi_square``
CONFIDENCE = 0.99       # of having met a nearer point before stopping
SAMPLE = 20_000         # vectors, about, that place the shard boundaries
ROWS_PER_SHARD = 10_000
CELL = 64               # vectors of one cell inside a shard
QUERY_BATCH = 1_000


def chi_square(value: np.ndarray) -> np.ndarray:
    """Distribution function with ``DIMENSIONS`` degrees of freedom."""
    half = np.minimum(value / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / factorial(i) for i in range(DIMENSIONS // 2))


def may_stop(projected: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Whether points at a projected distance or beyond can be left out, given
    the true distance of the current ``k``-th neighbour."""
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(projected > 0, (projected / bound) ** 2, 0.0)
    return chi_square(np.nan_to_num(ratio, nan=0.0, posinf=1e9)) >= CONFIDENCE


def projection(width: int) -> np.ndarray:
    return np.random.default_rng(71).standard_normal((width, DIMENSIONS))


@dataclass
class Splits:
    """A kd-tree over the projected space as (dimension, value) of each inner
    node in heap order; the leaves are the shards."""

    depth: int
    dimension: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "Splits":
        tree = cls(depth, np.zeros(1 << depth, np.int64), np.zeros(1 << depth))
        groups = {1: points}
        for node in range(1, 1 << depth):
            own = groups.pop(node)
            if len(own):
                at = int(np.argmax(own.var(axis=0)))
                tree.dimension[node], tree.value[node] = at, np.median(own[:, at])
            right = own[:, tree.dimension[node]] > tree.value[node]
            groups[2 * node], groups[2 * node + 1] = own[~right], own[right]
        return tree

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            right = points[np.arange(len(points)), self.dimension[node]] > self.value[node]
            node = 2 * node + right
        return node - (1 << self.depth)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _placed(vectors: DataFrame, width: int, splits: Splits) -> DataFrame:
    """Add each vector's projection and shard."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = projection(width)
        for batch in batches:
            points = _matrix(batch["vector"], width).astype(np.float64) @ matrix
            flat = pa.array(points.ravel(), pa.float64())
            offsets = pa.array(np.arange(len(points) + 1) * DIMENSIONS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.ListArray.from_arrays(offsets, flat),
                 pa.array(splits.leaf(points), pa.int64())], ["id", "vector", "point", "leaf"])

    return vectors.mapInArrow(place, "id long, vector array<double>, point array<double>, leaf long")


class ShardIndex:
    """The vectors of one shard in kd-tree cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray):
        order, todo, cells = [], [np.arange(len(ids))], []
        while todo:
            rows = todo.pop()
            spread = np.ptp(points[rows], axis=0)
            if len(rows) <= CELL or not spread.any():
                cells.append(len(rows))
                order.append(rows)
                continue
            ranked = rows[np.argsort(points[rows, int(np.argmax(spread))], kind="stable")]
            todo += [ranked[:len(ranked) // 2], ranked[len(ranked) // 2:]]
        rows = np.concatenate(order)
        self.ids, self.vectors = ids[rows], vectors[rows]
        self.first = np.concatenate([[0], np.cumsum(cells)])
        self.low = np.minimum.reduceat(points[rows], self.first[:-1], axis=0)
        self.high = np.maximum.reduceat(points[rows], self.first[:-1], axis=0)

    def search(self, query: int, vector: np.ndarray, point: np.ndarray, bound: float, k: int) -> list[tuple]:
        """Up to ``k`` nearest (distance, id), by distance and then id."""
        away = np.sqrt((np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(1))
        found_distance, found_id = np.zeros(0), np.zeros(0, np.int64)
        order = np.argsort(away, kind="stable")
        at, step = 0, 1
        while at < len(order) and not may_stop(away[order[at]], bound):
            rows = np.concatenate([np.arange(self.first[c], self.first[c + 1]) for c in order[at:at + step]])
            rows = rows[self.ids[rows] != query]
            distance = np.sqrt(((self.vectors[rows] - vector) ** 2).sum(1))
            near = distance <= bound
            found_distance = np.concatenate([found_distance, distance[near]])
            found_id = np.concatenate([found_id, self.ids[rows][near]])
            best = np.lexsort((found_id, found_distance))[:k]
            found_distance, found_id = found_distance[best], found_id[best]
            if len(best) == k:
                bound = min(bound, found_distance[-1])
            at, step = at + step, min(2 * step, 8)
        return list(zip(found_distance.tolist(), found_id.tolist()))


_FOUND = "query_id long, score double, id long"


def _search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each query (``id, vector, point, bound``) in its ``shard``.

    A shard's vectors and queries meet in one partition, vectors first, so a
    task holds one shard and a batch of queries at a time.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, built = None, [], None
        for batch in batches:
            keys = batch["shard"].to_numpy(zero_copy_only=False)
            asking = batch["asks"].to_numpy(zero_copy_only=False)
            width = len(batch["vector"][0])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (asking[1:] != asking[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                part = batch.slice(a, b - a)
                if keys[a] != shard:
                    shard, waiting, built = keys[a], [], None
                rows = (part["id"].to_numpy(), _matrix(part["vector"], width), _matrix(part["point"], DIMENSIONS))
                if not asking[a]:
                    waiting.append(rows)
                    continue
                if built is None and waiting:
                    built = ShardIndex(*[np.concatenate(x) for x in zip(*waiting)])
                if built is None:
                    continue
                found = [(query, d, i) for query, vector, point, bound in zip(
                    rows[0].tolist(), rows[1], rows[2], part["bound"].to_numpy())
                    for d, i in built.search(query, vector, point, bound, k)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["query_id", "score", "id"])

    stored = index.select("id", "vector", "point", F.lit(0.0).alias("bound"), "shard", F.lit(False).alias("asks"))
    asked = queries.select("id", "vector", "point", "bound", "shard", F.lit(True).alias("asks"))
    together = stored.union(asked).repartition("shard").sortWithinPartitions("shard", "asks")
    return together.mapInArrow(search, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    ranked = F.slice(F.array_sort(F.collect_list(F.struct("score", "id"))), 1, k)
    return found.groupBy("query_id").agg(ranked.alias("best"))


def nearest(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """The ``k`` nearest other vectors of every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id under its own
    column name and ``score``, the Euclidean distance in double precision,
    nearest first, ties to the smaller id; fewer than ``k`` if there are no
    more.  Vectors that are null, zero, of another length than most or hold a
    null, NaN or infinite component take no part, nor do rows without an id.
    Repeated rows count once.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).take(1)
    out = f"query_id long, rank int, {id_col} long, score double"
    if not widths:
        return spark.createDataFrame([], out)
    width, total = widths[0]["width"], widths[0]["count"]
    usable = usable.where(F.size("vector") == width).dropDuplicates(["id", "vector"])
    chosen = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE / total))
    sample = chosen.select("vector").toArrow()["vector"].combine_chunks()
    points = _matrix(sample, width) @ projection(width) if len(sample) else np.zeros((0, DIMENSIONS))
    splits = Splits.fit(points, max(0, int(np.ceil(np.log2(total / rows_per_shard)))))
    placed = stage(_placed(usable.select("id", "vector"), width, splits), "vectors")

    # Shards of vectors that coincide in projection cannot be cut by the tree.
    leaves = placed.groupBy("leaf").agg(
        F.count("*").alias("n"), *[f(F.col("point")[i]).alias(f"{name}{i}") for i in range(DIMENSIONS)
                                   for name, f in (("low", F.min), ("high", F.max))]).toPandas()
    parts = np.ceil(leaves["n"] / (2 * rows_per_shard)).astype(int).tolist()
    part_of = F.create_map(*[F.lit(int(x)) for pair in zip(leaves["leaf"], parts) for x in pair])
    most = max(parts)
    index = placed.withColumn("shard", F.col("leaf") * most + F.pmod(F.xxhash64("id"), part_of[F.col("leaf")]))
    low, high = (leaves[[f"{side}{i}" for i in range(DIMENSIONS)]].to_numpy() for side in ("low", "high"))
    numbers = leaves["leaf"].to_numpy()
    shards = {int(leaf): [int(leaf) * most + i for i in range(n)] for leaf, n in zip(numbers, parts)}

    queries = placed.join(usable.where("is_query").select("id"), "id", "left_semi")
    own = queries.withColumn("bound", F.lit(float("inf"))).withColumn(
        "shard", F.explode(F.transform(F.sequence(F.lit(0), part_of[F.col("leaf")] - 1), lambda i: F.col("leaf") * most + i)))
    first = stage(_best(_search(index, own, k), k), "neighbours")

    @F.arrow_udf("array<long>")
    def others(point: pa.Array, leaf: pa.Array, bound: pa.Array) -> pa.Array:
        """Shards that the stopping test does not rule out."""
        rows = []
        for at, home, d in zip(_matrix(point, DIMENSIONS), leaf.to_numpy(), bound.to_numpy()):
            away = np.sqrt((np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(1))
            rows.append([s for x in numbers[~may_stop(away, d) & (numbers != home)].tolist() for s in shards[x]])
        return pa.array(rows, pa.list_(pa.int64()))

    bound = F.when(F.size("best") >= k, F.element_at("best", k)["score"]).otherwise(float("inf"))
    bounded = queries.join(first.withColumnRenamed("query_id", "id"), "id", "left").withColumn(
        "bound", F.when(F.col("best").isNull(), float("inf")).otherwise(bound))
    rest = bounded.withColumn("shard", F.explode(others("point", "leaf", "bound")))
    found = _search(index, rest, k).union(
        first.select("query_id", F.explode("best").alias("b")).select("query_id", "b.score", "b.id"))
    return (_best(found, k).select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("b.id").alias(id_col), "b.score"))
