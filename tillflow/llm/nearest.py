"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected to a few dimensions with normal random weights. For two
points at distance ``d``, the squared distance of their projections over ``d``
squared follows a chi-square distribution. A search visits projected points
from the nearest on, in a kd-tree, and computes their true distances. It stops
when a point that is still unseen would be among the nearest only with a small
probability, by that distribution.

The top of the kd-tree deals the vectors out over tasks; its cuts come from a
bounded sample, and all vectors are indexed. A query first searches the part
that it would be in itself. The distances found there tell which other parts
it has to visit.

The largest inner product is the smallest distance after one more component
gives all vectors the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.session import materialize

_LEAF = 128
_ROUNDING = 1e-9


def chi_square_share(x: float, degrees: int) -> float:
    """Share of a chi-square distribution of even degrees that lies below x."""
    term, total = 1.0, 0.0
    for i in range(degrees // 2):
        total += term
        term *= x / 2 / (i + 1)
    return 1 - math.exp(-x / 2) * total


def chi_square_point(share: float, degrees: int) -> float:
    """The value that this share of the distribution lies below."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return high


@dataclass
class Cuts:
    """The top of the kd-tree: at each inner node a dimension and a value; 2**depth parts."""

    dims: list[int]
    values: list[float]

    @classmethod
    def from_sample(cls, points: np.ndarray, depth: int) -> "Cuts":
        dims, values, parts = [], [], [points]
        for _ in range(depth):
            below = []
            for part in parts:
                dim = int(np.argmax(part.std(0))) if len(part) else 0
                value = float(np.median(part[:, dim])) if len(part) else 0.0
                dims.append(dim)
                values.append(value)
                below += [part[part[:, dim] <= value], part[part[:, dim] > value]]
            parts = below
        return cls(dims, values)

    def part_of(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's part."""
        node, inner = np.zeros(len(points), np.int64), len(self.dims)
        for _ in range((inner + 1).bit_length() - 1):
            right = points[np.arange(len(points)), np.array(self.dims)[node]] > np.array(self.values)[node]
            node = 2 * node + 1 + right
        return node - inner

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point to each part's box."""
        gaps = np.zeros((len(points), 1, points.shape[1]))
        node = 0
        while node < len(self.dims):
            dims, values = np.array(self.dims[node : 2 * node + 1]), np.array(self.values[node : 2 * node + 1])
            away = points[:, dims] - values
            gaps = np.repeat(gaps, 2, axis=1)
            at = np.arange(len(dims))
            gaps[:, 2 * at, dims] = np.maximum(gaps[:, 2 * at, dims], away)
            gaps[:, 2 * at + 1, dims] = np.maximum(gaps[:, 2 * at + 1, dims], -away)
            node = 2 * node + 1
        return (gaps**2).sum(2)


class PartIndex:
    """A kd-tree over the projections of one part's vectors, with leaves side by side in memory."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray) -> None:
        order, bounds = self._leaves(points)
        self.ids, self.vectors, self.bounds = ids[order], vectors[order], bounds
        points = points[order]
        self.low = np.array([points[a:b].min(0) for a, b in bounds])
        self.high = np.array([points[a:b].max(0) for a, b in bounds])

    @staticmethod
    def _leaves(points: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        order, bounds, open_ = np.arange(len(points)), [], [(0, len(points))]
        while open_:
            a, b = open_.pop()
            if b - a <= _LEAF:
                bounds.append((a, b))
                continue
            own = points[order[a:b]]
            dim, middle = int(np.argmax(own.max(0) - own.min(0))), (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(own[:, dim], middle)]
            open_ += [(a, a + middle), (a + middle, b)]
        return order, bounds

    def search(self, own: int, query: np.ndarray, point: np.ndarray, k: int, reach: float, far: float, known: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best vectors found, other than the query's own.

        ``far`` less twice the inner product is the squared distance; ``reach``
        is the chi-square value of the stopping test. ``known`` is a k-th best
        inner product from elsewhere; worse vectors needn't be found.
        """
        gaps = (np.maximum(self.low - point, 0) ** 2 + np.maximum(point - self.high, 0) ** 2).sum(1)
        rows, scores, worst = np.zeros(0, np.int64), np.zeros(0), known
        for leaf in np.argsort(gaps, kind="stable").tolist():
            if gaps[leaf] > reach * max(0.0, far - 2 * worst) + _ROUNDING:
                break
            a, b = self.bounds[leaf]
            found = self.vectors[a:b] @ query
            good = np.flatnonzero(found >= worst - _ROUNDING)
            good = good[self.ids[a + good] != own]
            if len(good):
                rows, scores = np.concatenate([rows, a + good]), np.concatenate([scores, found[good]])
                if len(rows) > k:
                    # Products that differ only by rounding stay until the end, where ids break ties.
                    worst = max(worst, float(np.partition(scores, -k)[-k]))
                    near = scores >= worst - _ROUNDING
                    rows, scores = rows[near], scores[near]
        ids, scores = self.ids[rows], (self.vectors[rows] * query).sum(1)
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def _usable(vector: Column) -> Column:
    """Vectors with only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Space:
    """How vectors are brought to one length and projected."""

    weights: np.ndarray  # (components + 1) x projections
    longest: float  # largest squared length of a vector

    def points(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(0.0, self.longest - (vectors**2).sum(1)))
        # Sums by row, so that equal vectors get equal points.
        return np.einsum("ij,jk->ik", np.column_stack([vectors, rest]), self.weights)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    projections: int = 8,
    certainty: float = 0.97,
    part_rows: int = 8192,
    sample_rows: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """For each query row, the ``k`` rows of largest inner product with it that were found.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id, and a row is no
    neighbour of its own id. Each true neighbour is found with a probability of
    at least ``certainty``; ``projections`` is even. With up to ``k`` candidates
    all of them are returned. Rows take no part if their key or vector is null,
    if the vector is zero or has null or non-finite components, or if it has
    another number of components than most.

    The top of the tree is cut by at most ``sample_rows`` vectors. A part with
    more than ``part_rows`` vectors, such as very many copies of one, is dealt
    out over several tasks, which a query visits all.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"), is_query.alias("is_query")
    ).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size = usable.agg(F.mode(F.size("vector"), True)).first()[0] or 1
    usable = usable.where(F.size("vector") == size)
    rows, longest = usable.agg(F.count("*"), F.max(squares)).first()
    space = Space(np.random.default_rng(seed).standard_normal((size + 1, projections)), (longest or 0.0) * (1 + 1e-12))
    sample = usable.select("vector").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    depth = max(0, math.ceil(math.log2(max(1, rows) / part_rows)))
    cuts = Cuts.from_sample(space.points(_matrix(sample["vector"].combine_chunks(), size)), depth)
    reach = chi_square_point(certainty, projections)

    @F.arrow_udf(T.IntegerType())
    def part_of(vectors: pa.Array) -> pa.Array:
        return pa.array(cuts.part_of(space.points(_matrix(vectors, size))), pa.int32())

    placed = materialize(usable.withColumn("part", part_of("vector")), "vector-parts")
    counts = dict(placed.groupBy("part").count().collect())
    shards, shards_of = 0, []
    for part in range(1 << depth):
        own = max(1, math.ceil(counts.get(part, 0) / (2 * part_rows)))
        shards_of.append((shards, own))
        shards += own
    first = F.array(*[F.lit(a) for a, _ in shards_of])[F.col("part")]
    many = F.array(*[F.lit(n) for _, n in shards_of])[F.col("part")]
    placed = placed.withColumn("shard", (first + F.pmod(F.xxhash64("id"), many)).cast("int"))
    base = placed.select("shard", F.lit(False).alias("visit"), "id", "vector", F.lit(None).cast("double").alias("known"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, index = None, [], None
        for batch in batches:
            shard = batch.column(0).to_numpy()
            visit = batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(shard) != 0) | (np.diff(visit.astype(int)) != 0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(shard)]):
                own = batch.slice(a, b - a)
                if len(own) == 0:
                    continue
                ids, rows = own.column(2).to_numpy(), _matrix(own.column(3), size)
                if shard[a] != now:
                    now, parts, index = shard[a], [], None
                if not visit[a]:
                    parts.append((ids, rows))
                    continue
                if index is None and parts:
                    all_rows = np.concatenate([r for _, r in parts])
                    index = PartIndex(np.concatenate([i for i, _ in parts]), all_rows, space.points(all_rows))
                if index is None:
                    continue
                found = [
                    index.search(i, q, p, k, reach, float(q @ q) + space.longest, -np.inf if w is None else w)
                    for i, q, p, w in zip(ids.tolist(), rows, space.points(rows, True), own.column(4).to_pylist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(ids, [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    def searched(visits: DataFrame) -> DataFrame:
        return (
            base.union(visits)
            .repartitionById(shards, "shard")
            .sortWithinPartitions("shard", "visit")
            .mapInArrow(search, "query_id long, vec_id long, score double")
        )

    queries = placed.where("is_query")
    at_home = materialize(searched(queries.select("shard", F.lit(True), "id", "vector", F.lit(None).cast("double"))), "vectors-at-home")
    known = at_home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("known"))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def to_visit(vectors: pa.Array, known: pa.Array) -> pa.Array:
        rows = _matrix(vectors, size)
        worst = known.fill_null(-np.inf).to_numpy(zero_copy_only=False)
        away = np.maximum(0.0, (rows**2).sum(1) + space.longest - 2 * worst)
        near = cuts.distances(space.points(rows, True)) <= reach * away[:, None] + _ROUNDING
        return pa.array([[s for p in np.flatnonzero(row) for s in range(shards_of[p][0], sum(shards_of[p]))] for row in near], pa.list_(pa.int32()))

    visits = (
        queries.join(known, queries["id"] == known["query_id"], "left")
        .withColumn("to", F.explode(to_visit("vector", "known")))
        .where("to != shard")
        .select("to", F.lit(True), "id", "vector", "known")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        at_home.union(searched(visits))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
