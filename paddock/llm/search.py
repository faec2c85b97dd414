"""Exact search for the vectors with the largest inner products.

Vectors are cut into segments. From the mean and the deviation of each segment follows
a limit on the inner product (equally, on the distance): inside a segment of ``l``
numbers it can't exceed ``l`` times the product of the means plus the product of the two
deviations' lengths. Few long segments give a loose limit cheaply, more and shorter ones a
tighter limit. A task tests pairs from coarse to fine against the worst score that is still
in a query's best ``k``, and works out exact products for the pairs that survive, so no
result is lost.

Queries go out in blocks of bounded size, one pass over the vectors for each block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from paddock.llm.blocks import search_in_blocks

SEGMENTS = (4, 16)
STRETCH = 1024  # vectors tested at once, after the first few, which only set a mark to beat
FIRST = 64
PAIRS = 1 << 15


def quantised(vectors: DataFrame, scale: int = 256, keep: Sequence[str] = ()) -> DataFrame:
    """``vec_id`` and ``vector``, each component ``x`` turned into ``floor(scale * x)``, and the columns in ``keep``.

    Rows without an id, without a vector or with a null, NaN or infinite component go.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), *keep, whole.alias("vector"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block_queries: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. All rows of
    ``vectors`` are candidates but those with the query's own id; repeated rows count each.
    Vectors of unequal length aren't compared. Equal scores rank by the smaller id. A query
    with fewer candidates gets them all. Of queries with the same id, the smallest vector
    counts. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """

    def search(rows: list[Row]) -> DataFrame:
        block = vectors.sparkSession.sparkContext.broadcast([(r.vec_id, np.array(r.vector, dtype=np.int64)) for r in rows])
        found = vectors.select("vec_id", "vector").mapInArrow(_best_of(block, k), "query_id long, vec_id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return search_in_blocks(queries, "vec_id", block_queries, search).select("query_id", "rank", "vec_id", "score")


def _outline(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Numbers whose inner product for two vectors is at least that of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    spreads = [np.sqrt(((p - p.mean(axis=1, keepdims=True)) ** 2).sum(axis=1)) for p in parts]
    return np.stack(means + spreads, axis=1)


def _products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``i`` of ``a`` with the rows ``j`` of ``b``, a bounded number at a time."""
    out = np.empty(len(i))
    for at in range(0, len(i), PAIRS):
        part = slice(at, at + PAIRS)
        np.einsum("ij,ij->i", a[i[part]], b[j[part]], out=out[part])
    return out


class _Best:
    """The best ``k`` so far of a block of queries with vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.outlines = [_outline(vectors, s) for s in SEGMENTS]
        self.found = np.empty((3, 0), dtype=np.int64)  # query, score, vector id
        self.worst = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # Scores are whole, so half a point covers all rounding of the limits.
        query, other = np.nonzero(self.outlines[0] @ _outline(vectors, SEGMENTS[0]).T >= self.worst[:, None] - 0.5)
        for outline, segments in zip(self.outlines[1:], SEGMENTS[1:]):
            near = _products(outline, query, _outline(vectors, segments), other) >= self.worst[query] - 0.5
            query, other = query[near], other[near]
        scores = _products(self.vectors, query, vectors, other).astype(np.int64)
        use = (scores >= self.worst[query]) & (self.ids[query] != ids[other])
        found = np.concatenate([self.found, [query[use], scores[use], ids[other][use]]], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], np.arange(len(self.ids)))
        place = np.arange(found.shape[1]) - first[found[0]]
        self.found = found[:, place < self.k]
        last = place == self.k - 1
        self.worst[found[0][last]] = found[1][last]


def _best_of(block, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for width in {len(v) for _, v in block.value} - {0}:
            own = [(i, v) for i, v in block.value if len(v) == width]
            best[width] = _Best(np.array([i for i, _ in own]), np.array([v for _, v in own], dtype=np.float64), k)
        for batch in batches:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for width in best.keys() & set(lengths.tolist()):
                rows = np.flatnonzero(lengths == width)
                ids = batch.column("vec_id").to_numpy()[rows]
                own = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, width).astype(np.float64)
                for part in np.split(np.arange(len(ids)), range(FIRST, len(ids), STRETCH)):
                    best[width].add(ids[part], own[part])
        for b in best.values():
            query, score, other = b.found
            yield pa.RecordBatch.from_arrays([pa.array(b.ids[query]), pa.array(other), pa.array(score)], names=["query_id", "vec_id", "score"])

    return search
