"""Hard negatives: vectors of another label that are nearly as close to an anchor as its own kind.

An anchor's positives are its nearest vectors of the same label. Each positive opens a window
of scores, from a share of its own score up to it, and the best vectors of other labels inside
the window are its hard negatives.

Both searches join by threshold. A task indexes a stretch of vectors by dimension and leaves
out the last dimensions of every vector where their norm alone keeps them below the threshold.
Partial products over the indexed dimensions, plus the norms of what is left, bound each score
from above; exact products follow for the pairs that can still reach the threshold.
It starts high and falls until an anchor's windows are full or nothing below can count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from paddock.llm.blocks import search_in_blocks

STRETCH = 1024  # vectors indexed at once
GROUP = 8  # dimensions added up at once
ROUNDS = 4  # thresholds tried, the last one being as low as a score may count
PAIRS = 1 << 15
_FOUND = "anchor_id long, place int, vec_id long, score long"


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, block_anchors: int = 2048) -> DataFrame:
    """The hard negatives of each anchor and positive.

    Both tables have ``vec_id``, ``label`` and ``vector``, an array of whole numbers; scores are
    inner products. Rows with a null in any of them take no part, and vectors of unequal length
    aren't compared. An anchor's positives are the first ``positives`` rows of its label with another id.
    For each of them, the first ``negatives`` rows of other labels count whose score is at most the positive's
    and at least ``least_percent`` of it. Higher scores come first, then smaller ids; where there are
    fewer rows, all count. Repeated rows count each, but of anchors with the same id only the smallest.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``
    and ``negative_score``.
    """
    columns = ["vec_id", "label", "vector"]
    vectors = vectors.select(columns).dropna()
    anchors = anchors.select(columns).dropna().groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_a")).select("vec_id", "_a.*")
    unbounded = anchors.withColumn("windows", F.expr("array(struct(1 as place, null as low, null as high))"))
    found = _best(vectors, unbounded, True, positives, block_anchors).checkpoint()
    windows = found.groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("rank").alias("place"), F.ceil(F.col("score") * least_percent / 100).alias("low"), F.col("score").alias("high"))).alias("windows")
    )
    asked = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    others = _best(vectors, asked, False, negatives, block_anchors)
    named = found.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return others.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _best(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int, block_anchors: int) -> DataFrame:
    """The first ``k`` vectors in each window of each anchor, with their ``rank``."""

    def search(rows: list[Row]) -> DataFrame:
        block = vectors.sparkSession.sparkContext.broadcast(rows)
        found = vectors.mapInArrow(_search(block, same_label, k), _FOUND)
        first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)

    return search_in_blocks(anchors, "vec_id", block_anchors, search)


def _search(block, same_label: bool, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joins = {}
        for width in {len(r.vector) for r in block.value} - {0}:
            joins[width] = ThresholdJoin([r for r in block.value if len(r.vector) == width], same_label, k)
        for batch in batches:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for width in joins.keys() & set(lengths.tolist()):
                rows = np.flatnonzero(lengths == width)
                ids, labels = (batch.column(c).to_numpy(zero_copy_only=False)[rows] for c in ("vec_id", "label"))
                own = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, width).astype(np.float64)
                for part in np.split(np.arange(len(ids)), range(STRETCH, len(ids), STRETCH)):
                    joins[width].add(ids[part], labels[part], own[part])
        for join in joins.values():
            anchor, place, score, other = join.found
            columns = [join.ids[anchor], join.places[anchor, place].astype(np.int32), other, score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "place", "vec_id", "score"])

    return search


def _tail_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of each vector from each group of dimensions on, and a last column of 0."""
    groups = np.add.reduceat(vectors**2, range(0, vectors.shape[1], GROUP), axis=1)
    return np.pad(np.sqrt(np.cumsum(groups[:, ::-1], axis=1)[:, ::-1]), ((0, 0), (0, 1)))


class ThresholdJoin:
    """The best vectors so far in the windows of some anchors, all of one length."""

    def __init__(self, anchors: list[Row], same_label: bool, k: int):
        vectors = np.array([r.vector for r in anchors], dtype=np.float64)
        self.order = np.argsort(-(vectors**2).sum(axis=0), kind="stable")  # heavy dimensions first, so that tails are light
        self.vectors, self.same_label, self.k = vectors[:, self.order], same_label, k
        self.tails = _tail_norms(self.vectors)
        self.ids, self.labels = (np.array([r[c] for r in anchors]) for c in ("vec_id", "label"))
        shape = len(anchors), max(len(r.windows) for r in anchors)
        self.places = np.zeros(shape, dtype=np.int64)
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)
        for i, r in enumerate(anchors):
            for j, w in enumerate(r.windows):
                self.places[i, j] = w.place
                self.low[i, j], self.high[i, j] = -np.inf if w.low is None else w.low, np.inf if w.high is None else w.high
        self.low[self.low > self.high] = np.inf
        self.found = np.empty((4, 0), dtype=np.int64)  # anchor, window, score, vector id

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take in a stretch of vectors."""
        vectors = vectors[:, self.order]
        tails = _tail_norms(vectors)
        reach = self.tails[:, 0] * tails[:, 0].max() + 1
        above = np.minimum(self.high.max(axis=1), reach) + 1  # what earlier rounds have seen
        for left in range(ROUNDS - 1, -1, -1):
            least = np.maximum(self.low.min(axis=1), -reach)  # no lower score can count any more
            open_ = np.flatnonzero(least < above)
            if not len(open_):
                return
            threshold = np.ceil(least + (above - least) * left / (left + 1))
            anchor, other = self._candidates(open_, threshold[open_], vectors, tails)
            fits = (self.labels[anchor] == labels[other]) == self.same_label
            fits &= self.ids[anchor] != ids[other]
            anchor, other = anchor[fits], other[fits]
            score = _products(self.vectors, anchor, vectors, other)
            new = (score >= threshold[anchor]) & (score < above[anchor])
            self._keep(anchor[new], score[new], ids[other[new]])
            above = np.minimum(above, threshold)

    def _candidates(self, anchors: np.ndarray, threshold: np.ndarray, vectors: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs whose scores may reach the anchors' thresholds."""
        norms = self.tails[anchors, 0]
        weakest = ((threshold - 0.5) / np.maximum(norms, 1e-300)).min()
        indexed = (tails[:, :-1] >= weakest).sum(axis=1)  # groups of each vector that the index needs
        partial = np.zeros((len(anchors), len(vectors)))
        for group in range(indexed.max(initial=0)):
            dims = slice(group * GROUP, (group + 1) * GROUP)
            listed = np.flatnonzero(indexed > group)
            partial[:, listed] += self.vectors[anchors, dims] @ vectors[listed, dims].T
        partial += self.tails[anchors][:, indexed] * tails[np.arange(len(vectors)), indexed]
        anchor, other = np.nonzero(partial >= threshold[:, None] - 0.5)  # scores are whole: half a point covers rounding
        return anchors[anchor], other

    def _keep(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        pair, window = np.nonzero((score[:, None] >= self.low[anchor]) & (score[:, None] <= self.high[anchor]))
        if not len(pair):
            return
        found = np.concatenate([self.found, [anchor[pair], window, score[pair].astype(np.int64), ids[pair]]], axis=1)
        found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
        group = found[0] * self.low.shape[1] + found[1]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        self.found = found[:, place < self.k]
        full = place == self.k - 1
        self.low[found[0][full], found[1][full]] = found[2][full]


def _products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``i`` of ``a`` with the rows ``j`` of ``b``, a bounded number at a time."""
    parts = [np.einsum("ij,ij->i", a[i[at : at + PAIRS]], b[j[at : at + PAIRS]]) for at in range(0, len(i), PAIRS)]
    return np.concatenate(parts) if parts else np.zeros(0)
