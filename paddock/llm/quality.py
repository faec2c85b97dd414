"""Quality of documents by their nearest labelled neighbours.

Terms are the byte triples of a text, hashed, with a few that state how much the text
repeats itself. A singular value decomposition of the labelled sample's term weights gives a
latent space. Every labelled vector goes to every task, which computes the cosine of each
document with all of them, a block of documents at a time. The labels of the nearest
neighbours, weighted by similarity, make the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from paddock.llm.hashing import NOT_SPACE, Words, words_of

TERMS = 4096
_LEVELS = 16  # the last terms: how large a share of the words repeats one of the four before


def term_counts(words: Words) -> np.ndarray:
    """A row of term weights for each text: logarithms of counts."""
    texts = len(words.first) - 1
    counts = np.zeros((texts, TERMS), dtype=np.float32)
    data = words.data.astype(np.uint32)
    if len(data) > 2:
        triples = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435769)
        text = np.repeat(np.arange(texts), np.diff(words.bounds))
        whole = text[:-2] == text[2:]
        cells = text[:-2].astype(np.int64) * TERMS + (triples >> np.uint32(16)) % np.uint32(TERMS - _LEVELS)
        counts += np.bincount(cells[whole], minlength=texts * TERMS).reshape(texts, TERMS)
    hashes, sizes = words.hashes(), np.diff(words.first)
    again = np.zeros(len(hashes) + 1)
    for back in range(1, 5):
        again[back:-1] += hashes[back:] == hashes[:-back]
    repeated = np.diff(np.append(0, np.cumsum(again > 0))[np.append(words.first[:-1], len(hashes))])
    level = np.minimum(repeated / np.maximum(sizes, 1) * 2 * _LEVELS, _LEVELS - 1).astype(int)
    counts[np.arange(texts), TERMS - 1 - level] = sizes
    return np.log1p(counts)


@dataclass
class Neighbours:
    """A fitted classifier: term weights, latent axes, labelled vectors and their labels."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    k: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit((counts * self.rarity) @ self.axes)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 in the votes; one half without any neighbour."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.project(counts) @ self.vectors.T
        k = min(self.k, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** 8
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-30), 0.5)


def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int = 64, k: int = 15) -> Neighbours:
    """Fit the latent space to the term counts of labelled texts and keep their vectors."""
    rarity = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32) + 1
    weighted = counts * rarity
    weighted /= np.maximum(np.sqrt(np.einsum("ij,ij->i", weighted, weighted)), 1e-9)[:, None]
    axes = _right_vectors(weighted, dimensions)
    return Neighbours(rarity, axes, _unit(weighted @ axes), labels.astype(np.float32), k)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _right_vectors(matrix: np.ndarray, most: int, rounds: int = 12) -> np.ndarray:
    """The first right singular vectors, largest singular value first.

    Found by power iteration of a block of vectors, which needs little memory beside the matrix.
    """
    block = np.random.default_rng(3).standard_normal((matrix.shape[1], min(most + 32, len(matrix))), dtype=np.float32)
    for _ in range(rounds):
        block = np.linalg.qr(matrix.T @ (matrix @ block))[0]
    images = (matrix @ block).astype(np.float64)
    squares, turn = np.linalg.eigh(images.T @ images)
    use = np.flatnonzero(squares > 1e-6)[::-1][:most]
    return block @ turn[:, use].astype(np.float32)


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> Neighbours:
    """Learn from labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``, 0 or 1; other
    values and labels without a document go unused. The model is fitted to ``per_label``
    documents of each label, drawn by a hash of their ids; this bounds the driver's work and
    what the tasks hold. Their texts are turned into term counts by the tasks.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("_label"))
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    drawn = [
        present.where(F.col("_label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)
    ]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    rows = sample.select("doc_id", "_label", "text").mapInArrow(_counts, "doc_id long, label int, counts binary").collect()
    rows.sort()
    counts = np.array([np.frombuffer(r.counts, dtype=np.float16) for r in rows]).reshape(-1, TERMS)
    labels = np.array([r.label for r in rows])
    del rows
    return fit(counts, labels)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [
            row.astype(np.float16).tobytes() for _, _, words in words_of(batch.column("text"), NOT_SPACE) for row in term_counts(words)
        ]
        ids, labels = batch.column("doc_id").cast(pa.int64()), batch.column("_label").cast(pa.int32())
        yield pa.RecordBatch.from_arrays([ids, labels, pa.array(packed, pa.binary())], names=["doc_id", "label", "counts"])


def score(docs: DataFrame, model: Neighbours, out: str = "score") -> DataFrame:
    """Add to ``docs`` the column ``out``: from 0 to 1, higher where ``text`` is likelier good.

    Texts that are null, empty or like no labelled one get one half. Repeated rows get the same score.
    """
    return docs.withColumn(out, _scores(docs, model))


def _scores(docs: DataFrame, model: Neighbours) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> pa.Array:
        found = [shared.value.scores(term_counts(words)) for _, _, words in words_of(texts, NOT_SPACE)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return F.arrow_udf(scores, DoubleType())(docs["text"])


def keep_good(docs: DataFrame, model: Neighbours, least: float = 0.5) -> DataFrame:
    """``docs`` without those that score below ``least``."""
    return docs.where(_scores(docs, model) >= least)
