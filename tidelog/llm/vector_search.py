"""Exact nearest vectors by inner product, through a pivot-distance index.

One more coordinate brings all vectors to the same length; the largest inner
product is then the smallest distance. Every vector is filed under its nearest
pivot at its distance from it. Blocks of neighbours in that order are rings
around a pivot, and the triangle inequality tells from a query's own distance
to the pivot how near a ring can come. Queries travel to the parts of the index
that can hold a result, meet the rings there from the nearest on, and skip all that
are too far to improve what they have found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidelog.session import materialize, ship_package

PIVOTS = 32
#: Vectors from which pivots are chosen, and which give each query a first bound.
SAMPLE = 4096
#: Vectors in a ring, and queries that are searched together.
RING = 1024
QUERIES = 256
#: Rings that lie in memory together while groups of queries pass them.
RINGS_AT_ONCE = 16


def whole_numbers(vector: Column, scale: int) -> Column:
    """``vector`` with each component x as floor(scale * x); null if the vector
    is null or holds anything but finite numbers."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale)))


class Pivots:
    """Pivots among a sample of vectors, each the farthest from those before it."""

    def __init__(self, sample: np.ndarray, longest: float, count: int):
        self.longest = longest  # the squared length that all vectors are brought to
        self.sample = sample
        lifted = self.lift(sample)
        chosen, far = [0], np.full(len(lifted), np.inf)
        while len(chosen) < min(count, len(lifted)):
            far = np.minimum(far, ((lifted - lifted[chosen[-1]]) ** 2).sum(1))
            chosen.append(int(far.argmax()))
        self.points = lifted[chosen]

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(float)
        return np.column_stack([vectors, np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0))])

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(1)[:, None] + (self.points**2).sum(1) - 2 * points @ self.points.T
        return np.sqrt(np.maximum(squares, 0))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is faster where it is exact too."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    if bound < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _file(pivots, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivots.value.distances(pivots.value.lift(_matrix(batch.column("codes"), width)))
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest), pa.array(distances[np.arange(len(nearest)), nearest]), *batch.columns],
                ["pivot", "distance", *batch.schema.names],
            )

    return run


def _slices(batches: Iterator[pa.RecordBatch], size: int, by_pivot: bool) -> Iterator[pa.RecordBatch]:
    """Rows in order, ``size`` at a time and, if asked, one pivot at a time."""
    for batch in batches:
        pivot = batch.column("pivot").to_numpy()
        cuts = np.flatnonzero(pivot[1:] != pivot[:-1]) + 1 if by_pivot else []
        bounds = [0, *cuts, len(pivot)]
        for a, b in zip(bounds, bounds[1:], strict=False):
            for at in range(a, b, size):
                yield batch.slice(at, min(size, b - at))


def _rings(width: int):
    """Rings of neighbours, dealt in order into parts of ``RINGS_AT_ONCE``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, part in enumerate(_slices(batches, RING, True)):
            distance = part.column("distance").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([task + number // RINGS_AT_ONCE]),
                    part.column("pivot").slice(0, 1),
                    pa.array([distance.min()]),
                    pa.array([distance.max()]),
                    pa.array([part.column("row").to_numpy().tobytes()]),
                    pa.array([part.column("vec_id").to_numpy().tobytes()]),
                    pa.array([_matrix(part.column("codes"), width).tobytes()]),
                ],
                ["part", "pivot", "inner", "outer", "rows", "ids", "vectors"],
            )

    return run


def _query_groups(pivots, width: int, k: int):
    """Groups of queries with, for each pivot, the nearest and farthest ring that may hold a result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pivots.value
        for part in _slices(batches, QUERIES, False):
            vectors = _matrix(part.column("codes"), width)
            lengths = (vectors.astype(float) ** 2).sum(1)
            # a query is no candidate of its own, so one more of the sample is needed for a bound
            scores = np.sort(_products(vectors, index.sample), axis=1)[:, ::-1]
            worst = scores[:, k].astype(float) if scores.shape[1] > k else np.full(len(vectors), -np.inf)
            reach = np.sqrt(np.maximum(lengths + index.longest - 2 * worst, 0)) * (1 + 1e-9) + 1e-6
            distances = index.distances(np.column_stack([vectors, np.zeros(len(vectors))]))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row").slice(0, 1),
                    pa.array([part.column("row").to_numpy().tobytes()]),
                    pa.array([part.column("vec_id").to_numpy().tobytes()]),
                    pa.array([vectors.tobytes()]),
                    pa.array([distances.tobytes()]),
                    pa.array([reach.tobytes()]),
                    pa.array([(distances - reach[:, None]).min(axis=0).tolist()]),
                    pa.array([(distances + reach[:, None]).max(axis=0).tolist()]),
                ],
                ["group", "q_rows", "q_ids", "q_vectors", "q_distances", "q_reach", "low", "high"],
            )

    return run


class _Ring:
    def __init__(self, row: dict, width: int):
        self.pivot, self.inner, self.outer = row["pivot"], row["inner"], row["outer"]
        self.rows, self.ids = np.frombuffer(row["rows"], np.int64), np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(self.rows), width)


def _best_of_rings(group: dict, rings: list[_Ring], width: int, k: int, longest: float) -> pa.RecordBatch:
    """The ``k`` best of each query of a group among some rings, nearest rings first."""
    q_rows, q_ids = np.frombuffer(group["q_rows"], np.int64), np.frombuffer(group["q_ids"], np.int64)
    queries = np.frombuffer(group["q_vectors"], np.int64).reshape(len(q_rows), width)
    distances = np.frombuffer(group["q_distances"]).reshape(len(q_rows), -1)
    lengths = (queries.astype(float) ** 2).sum(1)
    lowest = np.iinfo(np.int64).min
    best = tuple(np.full((len(q_rows), k), v, np.int64) for v in (lowest, 0, -1))
    reach = np.frombuffer(group["q_reach"])

    def bounds(ring: _Ring) -> np.ndarray:
        own = distances[:, ring.pivot]
        return np.maximum(np.maximum(own - ring.outer, ring.inner - own), 0)

    for ring in sorted(rings, key=lambda r: bounds(r).min()):
        found = np.sqrt(np.maximum(lengths + longest - 2.0 * best[0][:, -1], 0)) * (1 + 1e-9) + 1e-6
        open_ = np.flatnonzero(bounds(ring) <= np.where(best[2][:, -1] < 0, reach, np.minimum(reach, found)))
        if not len(open_):
            continue
        score = _products(queries[open_], ring.vectors)
        own_row = ring.rows == q_rows[open_][:, None]
        # those that reach the k-th best of this ring, ties included
        top = np.where(own_row, lowest, score)
        last = np.partition(top, -k, axis=1)[:, -k] if len(ring.rows) > k else np.full(len(open_), lowest)
        last = np.maximum(last, best[0][open_, -1])
        for q, i in enumerate(open_.tolist()):
            chosen = np.flatnonzero((top[q] >= last[q]) & ~own_row[q])
            if len(chosen):
                merged = [
                    np.concatenate([old[i], new])
                    for old, new in zip(best, (score[q, chosen], ring.ids[chosen], ring.rows[chosen]), strict=True)
                ]
                order = np.lexsort((merged[2], merged[1], -merged[0].astype(float), merged[2] < 0))[:k]
                for old, new in zip(best, merged, strict=True):
                    old[i] = new[order]
    score, ids, rows = best
    at, place = np.nonzero(rows >= 0)
    columns = (q_rows[at], q_ids[at], ids[at, place], rows[at, place], score[at, place])
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_row", "query_id", "vec_id", "row", "score"])


def _search(width: int, k: int, longest: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows are the rings of a part, then the query groups that may find something in them."""
        part, rings = None, []
        for batch in batches:
            for number in range(len(batch)):
                row = batch.slice(number, 1).to_pylist()[0]
                if row["part"] != part:
                    part, rings = row["part"], []
                if row["group"] is None:
                    rings.append(_Ring(row, width))
                else:
                    yield _best_of_rings(row, rings, width, k, longest)

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows of
    ``vectors`` (vec_id, embedding), in whole numbers (``whole_numbers``):
    query_id, rank from 1, vec_id and score, ties to the smaller vec_id.

    Rows with a null vec_id or without a usable vector take no part. Rows that
    repeat are rows of their own, also as results of each other; short vectors
    are filled up with zeros."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = materialize(
        vectors.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            whole_numbers(F.col("embedding"), scale).alias("codes"),
            F.coalesce(is_query, F.lit(False)).alias("query"),
        ).where("vec_id is not null and codes is not null")
    )
    square = F.aggregate("codes", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest, count = rows.agg(F.max(F.size("codes")), F.max(square), F.count("*")).first()
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    if width is None:
        return spark.createDataFrame([], schema)
    width = max(1, width)
    # about SAMPLE rows, chosen by a hash
    chosen = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE / count)
    sample = rows.where(chosen).select("codes").toArrow().column(0).combine_chunks()
    pivots = spark.sparkContext.broadcast(Pivots(_matrix(sample, width), longest, PIVOTS))
    filed = materialize(
        rows.mapInArrow(
            _file(pivots, width),
            "pivot bigint, distance double, row bigint, vec_id bigint, codes array<bigint>, query boolean",
        ).repartitionByRange("pivot", "distance", "row")
        .sortWithinPartitions("pivot", "distance", "row")
    )
    rings = materialize(
        filed.mapInArrow(
            _rings(width),
            "part bigint, pivot bigint, inner double, outer double, rows binary, ids binary, vectors binary",
        )
    )
    groups = materialize(
        filed.where("query").mapInArrow(
            _query_groups(pivots, width, k),
            "group bigint, q_rows binary, q_ids binary, q_vectors binary, q_distances binary, q_reach binary, "
            "low array<double>, high array<double>",
        )
    )
    # each ring travels once, to its part; query groups go to every part that they may find something in
    parts = rings.groupBy("part", "pivot").agg(F.min("inner").alias("inner"), F.max("outer").alias("outer"))
    by_pivot = groups.select("group", F.posexplode(F.arrays_zip("low", "high")).alias("pivot", "reach"))
    visits = (
        by_pivot.withColumn("pivot", F.col("pivot").cast("long"))
        .join(parts, "pivot")
        .where("outer >= reach.low and inner <= reach.high")
        .select("group", "part")
        .distinct()
    )
    found = (
        rings.unionByName(visits.join(groups.drop("low", "high"), "group"), allowMissingColumns=True)
        .repartition("part")
        .sortWithinPartitions("part", F.col("group").asc_nulls_first())
        .mapInArrow(_search(width, k, longest), "query_row bigint, query_id bigint, vec_id bigint, row bigint, score bigint")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
