"""Exact search for the largest inner products with a pivot-distance index.

Vectors get one more component that makes them all equally long, after which the
largest inner product with a query belongs to the nearest vector. The index
keeps every vector under its nearest pivot, ordered by the distance to it. A
search looks at rings around a pivot, those as far from it as the query first,
and stops when the triangle inequality rules out that a farther ring has
anything nearer than what is already found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.session import cut_lineage

PIVOTS = 32
#: Vectors of a ring.
RING = 1024
#: Queries that are sent to all tasks at once.
QUERY_BLOCK = 8192
#: Products and sums below this are exact in floating point.
_EXACT = float(1 << 53)


@dataclass
class VectorIndex:
    """points: (cell, distance, vec_id, packed) sorted by cell and distance in each
    partition; pivots: their ids and whole numbers; length: of the longest vector."""

    points: DataFrame
    pivot_ids: np.ndarray
    pivots: np.ndarray
    length: float


def _whole(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """(vec_id, numbers): vectors as whole numbers, without unusable ones."""
    usable = F.expr(f"{column} is not null and not exists({column}, x -> x is null or isnan(x) or abs(double(x)) = double('inf'))")
    numbers = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(usable).select("vec_id", numbers.alias("numbers"))


def _matrix(rows: list[np.ndarray], size: int) -> np.ndarray:
    full = np.zeros((len(rows), size))
    for row, numbers in zip(full, rows):
        row[:len(numbers)] = numbers
    return full


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows as 64-bit integers."""
    if a.size and b.size and abs(a).max() * abs(b).max() * a.shape[1] >= _EXACT:
        return a.astype("int64") @ b.T.astype("int64")
    return (a @ b.T).astype("int64")


def _to_pivots(points: np.ndarray, index_length: float, pivots: np.ndarray, lifted: bool) -> np.ndarray:
    """Distances to the pivots, once all vectors are lifted to the same length;
    queries have 0 as the further component."""
    rest = lambda x: np.sqrt(np.maximum(index_length ** 2 - (x ** 2).sum(axis=1), 0))
    own = rest(points) if lifted else np.zeros(len(points))
    square = (points ** 2).sum(axis=1)[:, None] + own[:, None] ** 2 + index_length ** 2 \
        - 2 * (points @ pivots.T + own[:, None] * rest(pivots))
    return np.sqrt(np.maximum(square, 0))


def index_vectors(vectors: DataFrame, column: str = "embedding", scale: int = 256) -> VectorIndex:
    """Index vectors whose components count as floor(scale * x).

    Vectors that are null or have null or non-finite components are left out;
    shorter ones count as if filled up with zeros.
    """
    whole = _whole(vectors, column, scale)
    size, square = whole.agg(F.max(F.size("numbers")), F.max(
        F.aggregate("numbers", F.lit(0.0), lambda t, x: t + x * x))).first()
    size, length = size or 1, float(np.sqrt(square or 0.0))
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = _matrix([r.numbers for r in chosen], size)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            points = _matrix(rows.numbers.tolist(), size)
            far = _to_pivots(points, length, pivots, True)
            yield pd.DataFrame({"cell": far.argmin(axis=1).astype("int32"), "distance": far.min(axis=1),
                                "vec_id": rows.vec_id, "packed": [p.tobytes() for p in points]})

    order = ["cell", "distance", "vec_id"]
    points = whole.mapInPandas(place, "cell int, distance double, vec_id long, packed binary")
    points = cut_lineage(points, "vectors").repartitionByRange(*order).sortWithinPartitions(*order)
    return VectorIndex(cut_lineage(points, "vectors"), np.array([r.vec_id for r in chosen], "int64"), pivots, length)


class _Best:
    """The k best of each query so far, by score, then smaller id."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor
        self.score = np.full((queries, k), np.iinfo("int64").min + 1)
        self.id = np.full((queries, k), np.iinfo("int64").max)

    def least(self) -> np.ndarray:
        return np.maximum(self.score[:, -1], self.floor)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """scores: a row for each of the queries `rows`, a column for each id, by id."""
        some = (scores >= self.least()[rows, None]).any(axis=1)
        rows, scores = rows[some], scores[some]
        all_scores = np.concatenate([self.score[rows], scores], axis=1)
        all_ids = np.concatenate([self.id[rows], np.broadcast_to(ids, scores.shape)], axis=1)
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :self.k]
        self.score[rows] = np.take_along_axis(all_scores, order, 1)
        self.id[rows] = np.take_along_axis(all_ids, order, 1)


def search(index: VectorIndex, queries: DataFrame, k: int = 5, column: str = "embedding",
           scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query.

    queries: (vec_id, column) rows; a vector with the query's own vec_id is no
    result. Ties go to the smaller vec_id, and a query gets fewer results if the
    index has fewer vectors. Unusable queries are left out, as in the index.
    Queries are handled in blocks of bounded size, each against the whole index.
    """
    spark, size = queries.sparkSession, index.pivots.shape[1]
    block = F.pmod(F.xxhash64("vec_id"), F.lit(1 + queries.count() * 5 // (4 * QUERY_BLOCK))).cast("int")
    asked = cut_lineage(_whole(queries, column, scale).withColumn("block", block), "vectors")
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for number in sorted(r.block for r in asked.select("block").distinct().collect()):
        rows = asked.where(F.col("block") == number).select("vec_id", "numbers").collect()
        sent = spark.sparkContext.broadcast((np.array([r.vec_id for r in rows], "int64"),
                                             _matrix([r.numbers[:size] for r in rows], size)))
        found = found.unionByName(index.points.mapInPandas(_searcher(sent, index, k), found.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _searcher(sent, index: VectorIndex, k: int):
    pivot_ids, pivots, length = index.pivot_ids, index.pivots, index.length

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, points = sent.value
        known = _products(points, pivots).astype("float64")
        known[ids[:, None] == pivot_ids] = -np.inf
        floor = np.sort(known, axis=1)[:, -k] if len(pivots) > k else np.full(len(ids), -np.inf)
        floor = np.maximum(floor, np.iinfo("int64").min).astype("int64")
        best, far = _Best(len(ids), k, floor), _to_pivots(points, length, pivots, False)
        square = (points ** 2).sum(axis=1) + length ** 2
        for rows in batches:
            for cell, part in rows.groupby("cell"):
                _expand(part, far[:, cell], points, ids, square, best)
        kept = best.id < np.iinfo("int64").max
        yield pd.DataFrame({"query_id": np.repeat(ids, kept.sum(axis=1)), "vec_id": best.id[kept],
                            "score": best.score[kept]})

    return run


def _expand(part: pd.DataFrame, far: np.ndarray, points: np.ndarray, ids: np.ndarray,
            square: np.ndarray, best: _Best) -> None:
    """Look at the rings of a cell from each query's own distance outwards."""
    distance = part.distance.to_numpy()
    starts = np.arange(0, len(part), RING)
    low, high = distance[starts], distance[np.minimum(starts + RING, len(part)) - 1]
    gap = np.maximum(np.maximum(low - far[:, None], far[:, None] - high), 0)
    order = gap.argsort(axis=1)
    for step in range(len(starts)):
        ring = order[:, step]
        radius = np.sqrt(np.maximum(square - 2.0 * best.least(), 0)) * (1 + 1e-9) + 1e-6
        open_ = gap[np.arange(len(ids)), ring] <= radius
        if not open_.any():
            return
        for one in np.unique(ring[open_]):
            queries = np.flatnonzero(open_ & (ring == one))
            rows = part.iloc[starts[one]:starts[one] + RING]
            vectors = np.frombuffer(b"".join(rows.packed)).reshape(len(rows), -1)
            scores, own = _products(points[queries], vectors), rows.vec_id.to_numpy()
            keep = ids[queries, None] != own
            if not keep.all():  # a query is no result of its own
                for q in np.flatnonzero(~keep.all(axis=1)):
                    best.add(queries[q:q + 1], scores[q:q + 1, keep[q]], own[keep[q]])
                rest = keep.all(axis=1)
                queries, scores = queries[rest], scores[rest]
            best.add(queries, scores, own)
