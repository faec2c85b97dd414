"""Near-duplicate documents.

Texts are compared as weighted sets of shingles, five words each. A shingle's weight is
its damped number of occurrences times its inverse document frequency, and the similarity of
two texts is their weighted Jaccard similarity. Improved consistent weighted sampling
draws the same shingle from two texts with just that probability. Bands of several
samples bring similar texts together. The buckets of one central text form a group, and the exact
similarity of all its texts, worked out from the whole texts, tells which of them are linked. A group
is compared where its texts are, in blocks of bounded size, and gives no more links than it has
texts, however many pairs are similar. Links chain into classes.

Copies of one text are put together first and searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import LETTERS_AND_DIGITS, Words, runs, scramble, words_of
from paddock.plans.graphs import connected_components
from paddock.session import use_checkpoint_dir

SHINGLE_WORDS = 5
SAMPLES = 32
BAND_SAMPLES = 5
SHUFFLES = 8  # of the samples; each gives SAMPLES // BAND_SAMPLES bands
_BUCKET_BITS = 16
_COMMON = 1 / 16  # share of documents from which on a shingle loses weight
BLOCK_TEXTS, BLOCK_CHARS = 1000, 1 << 22  # about the most that is compared with as much again at once
_FEW = 8  # shingles in so many texts of a block or fewer are compared pair by pair


def shingles(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """The different shingles of each text, sorted, and how often each occurs.

    A text of fewer words has one shingle, one without words none.
    """
    hashed = list(runs(words.hashes(), SHINGLE_WORDS))
    out = []
    for first, last in zip(words.first[:-1], words.first[1:]):
        n = min(SHINGLE_WORDS, last - first)
        own = hashed[n - 1][first : last - n + 1] if n else hashed[0][:0]
        out.append(np.unique(scramble(own), return_counts=True))
    return out


def _bucket(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of shingles, by the first bits of their hash.

    From 1, for a shingle in all documents, to 2, for one in a sixteenth of them or fewer.
    Shingles that share their first bits count together. As there are far more buckets than
    a document has shingles, this adds little to the share of documents, whatever their number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, texts = np.zeros(1 << _BUCKET_BITS, dtype=np.int64), 0
        for batch in batches:
            texts += len(batch)
            for _, _, words in words_of(batch.column("text"), LETTERS_AND_DIGITS):
                found = [np.unique(_bucket(own)) for own, _ in shingles(words)]
                table += np.bincount(np.concatenate(found), minlength=len(table))
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(table[at], texts))], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    texts = counts.loc[counts["bucket"] < 0, "n"].sum()
    own = counts[counts["bucket"] >= 0]
    share = np.zeros(1 << _BUCKET_BITS)
    share[own["bucket"].to_numpy(np.int64)] = own["n"].to_numpy(np.float64) / max(texts, 1)
    return (1 + np.log(np.clip(share, _COMMON, 1)) / np.log(_COMMON)).astype(np.float32)


def _weights(found: np.ndarray, times: np.ndarray, rare: np.ndarray) -> np.ndarray:
    return (1 + np.log(times)) * rare[_bucket(found)]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], rare: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts' shingles; 0 if both have none."""
    one, two = _weights(*a, rare), _weights(*b, rare)
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(one[i], two[j]).sum()
    total = one.sum() + two.sum() - shared
    return float(shared / total) if total else 0.0


@cache
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Values of a Gamma(2, 1) variable and their logarithms at 65,536 even steps of its
    distribution, a multiplier for each sample, and the samples of each band."""
    steps = (np.arange(1 << 16) + 0.5) / (1 << 16)
    x = np.geomspace(1e-4, 40, 400_000)
    gamma = np.interp(steps, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)
    chance = np.random.default_rng(7)
    factors = chance.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    bands = [chance.permutation(SAMPLES)[: SAMPLES // BAND_SAMPLES * BAND_SAMPLES].reshape(-1, BAND_SAMPLES) for _ in range(SHUFFLES)]
    return gamma, np.log(gamma), factors, np.concatenate(bands)


def band_keys(found: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of bucket keys for each text with shingles ``found[first[i]:first[i + 1]]``.

    No text may be without shingles. For each sample, a shingle of weight ``w`` draws ``r``, ``c``
    and ``b`` from its hash, falls on step ``t = floor(ln w / r + b)``, and the shingle with the least
    ``ln c - r (t - b + 1)`` wins; the sample is this shingle with its step.
    """
    gamma, log_gamma, factors, bands = _draws()
    log_weights, starts, sizes = np.log(weights).astype(np.float32), first[:-1], np.diff(first)
    samples = np.empty((len(starts), SAMPLES), dtype=np.uint64)
    low = np.uint64(0xFFFF)
    for k, factor in enumerate(factors):
        drawn = found * factor
        r = gamma[drawn >> np.uint64(48)]
        shift = ((drawn >> np.uint64(16)) & low).astype(np.float32) / np.float32(1 << 16)
        step = np.floor(log_weights / r + shift)
        rank = log_gamma[(drawn >> np.uint64(32)) & low] - r * (step - shift + 1)
        least = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), sizes))
        winner = least[np.searchsorted(least, starts)]
        samples[:, k] = scramble(found[winner] + step[winner].astype(np.int64).view(np.uint64) * factor)
    keys = np.zeros((len(starts), len(bands)), dtype=np.uint64)
    for place in range(BAND_SAMPLES):
        keys = scramble(keys + samples[:, bands[:, place]])
    return scramble(keys + np.arange(len(bands), dtype=np.uint64))


def classes(docs: DataFrame, threshold: float = 0.8, earlier: DataFrame | None = None) -> DataFrame:
    """The class of every document: ``doc_id`` and ``class_id``, the smallest id of the class.

    ``docs`` has ``doc_id`` and ``text``. Documents whose texts have the same words in the same
    order are copies. Texts with a similarity of ``threshold`` or more are linked; links and
    copies chain. Texts without words are like no other, and a document without a match is a
    class of its own. Rows with the same ``doc_id`` are one document, alike if any of its texts is, and give one row; a null
    ``doc_id`` has a null class. ``earlier`` may hold texts that documents had before; they count too.
    """
    spark = docs.sparkSession
    use_checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rare = spark.sparkContext.broadcast(rarity(texts))
    if earlier is not None:
        texts = texts.unionByName(earlier.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    signed = texts.where(F.col("doc_id").isNotNull()).mapInArrow(_signatures(rare), "doc_id long, high long, low long, keys array<long>")
    if earlier is not None:
        signed = signed.dropDuplicates(["doc_id", "high", "low"])  # most texts are as they were
    signed = signed.checkpoint()
    worded = signed.where(F.col("high").isNotNull())
    # Tables that are written before a join let Spark split the rows of a key with many copies.
    copies = worded.groupBy("high", "low").agg(F.min("doc_id").alias("first_id")).checkpoint()
    copies = worded.select("doc_id", "high", "low").join(copies, ["high", "low"]).select("doc_id", "first_id").checkpoint()

    alone = copies.where(F.col("doc_id") == F.col("first_id")).select("doc_id").distinct()
    searched = signed.join(alone, "doc_id", "left_semi")
    groups = _groups(searched.select("doc_id", F.explode("keys").alias("key")))
    links = _links(texts, groups, rare, threshold)
    edges = links.select(F.col("doc_id").alias("src"), F.col("other_id").alias("dst")).unionByName(
        copies.where(F.col("doc_id") != F.col("first_id")).select(F.col("doc_id").alias("src"), F.col("first_id").alias("dst"))
    )
    linked = edges.select("src").unionByName(edges.select(F.col("dst").alias("src"))).distinct()
    found = connected_components(linked.select(F.col("src").alias("id")), edges)
    everyone = texts.select("doc_id").distinct()
    return everyone.join(found, F.col("doc_id") == F.col("id"), "left").select("doc_id", F.coalesce("label", "doc_id").alias("class_id"))


def _signatures(rare):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            highs, lows, keys = [], [], []
            for _, _, words in words_of(batch.column("text"), LETTERS_AND_DIGITS):
                hashes, found = words.hashes(), shingles(words)
                for first, last in zip(words.first[:-1], words.first[1:]):
                    places = np.arange(1, last - first + 1, dtype=np.uint64)
                    own = hashes[first:last]
                    for half, out in ((scramble(own + places), highs), (scramble(own ^ scramble(places)), lows)):
                        out.append(int(half.sum(dtype=np.uint64).view(np.int64)) if len(own) else None)
                sizes = np.array([len(own) for own, _ in found])
                full = np.flatnonzero(sizes)
                rows: list[np.ndarray | None] = [None] * len(found)
                if len(full):
                    every = np.concatenate([own for own, _ in found])
                    weights = _weights(every, np.concatenate([times for _, times in found]), rare.value)
                    for i, row in zip(full, band_keys(every, weights, np.append(0, np.cumsum(sizes[full]))).view(np.int64)):
                        rows[i] = row
                keys += rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(highs, pa.int64()), pa.array(lows, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "high", "low", "keys"],
            )

    return sign


def _groups(keyed: DataFrame) -> DataFrame:
    """Texts to compare with each other: ``centre`` and ``doc_id``, the centres included.

    A bucket's centre is the text that meets the most others over all its buckets: one from
    which many copies were made, not a copy with changes of its own. So most buckets of similar
    texts have the same centre, and texts that share any bucket share a group.
    """
    several = F.min("doc_id") < F.max("doc_id")  # a document can have more than one text
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), several.alias("_several")).where("_several").drop("_several").checkpoint()
    members = keyed.join(shared, "key").checkpoint()
    met = members.groupBy("doc_id").agg(F.sum("n").alias("_met"))
    centres = (
        members.select("key", "doc_id")
        .join(met, "doc_id")
        .groupBy("key")
        .agg(F.max(F.struct("_met", (-F.col("doc_id")).alias("_id"))).alias("_centre"))
        .select("key", (-F.col("_centre._id")).alias("centre"))
        .checkpoint()
    )
    return members.select("key", "doc_id").join(centres, "key").select("centre", "doc_id").distinct()


def likely_in(ids: DataFrame, most_bits: int = 1 << 26) -> Column:
    """Whether a row's ``doc_id`` may be in ``ids``: true for all that are, and for a few others.

    A table of marked hashes travels to the rows, so that most of those without a match never have to be
    shuffled. Beyond ``most_bits`` / 16 ids it lets more of them pass.
    """
    size = 1 << min(max((16 * ids.count()).bit_length(), 16), most_bits.bit_length() - 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    bits = ids.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(doc_id), {size}) & 63 AS INT))")).alias("bits")).toPandas()
    table = np.zeros(size >> 6, dtype=np.int64)
    table[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    marked = ids.sparkSession.sparkContext.broadcast(table)

    def is_marked(places: pa.Array) -> pa.Array:
        at = np.asarray(places)
        return pa.array(marked.value[at >> 6] >> (at & 63) & 1 == 1)

    return F.arrow_udf(is_marked, "boolean")(place)


def _links(texts: DataFrame, groups: DataFrame, rare, threshold: float) -> DataFrame:
    """``doc_id`` and ``other_id`` of linked texts: enough of them to join all similar texts of a group.

    A large group is dealt into blocks, and each block is compared with itself and every other.
    """
    groups = groups.checkpoint()
    wanted = groups.select("doc_id").distinct()
    compared = texts.where(likely_in(wanted)).join(wanted, "doc_id", "left_semi").distinct().withColumn("_chars", F.length("text")).checkpoint()
    members = groups.join(compared.select("doc_id", "_chars"), "doc_id")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("_chars") / BLOCK_CHARS))
    sized = groups.join(members.groupBy("centre").agg(blocks.alias("_blocks")), "centre")
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks"))
    dealt = sized.select("centre", "doc_id", own.alias("_own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_with"))
    place = ["centre", "low", "high"]
    dealt = dealt.select("centre", "doc_id", F.least("_own", "_with").alias("low"), F.greatest("_own", "_with").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, sets = None, [], []
        for batch in batches:
            found = [s for _, _, words in words_of(batch.column("text"), LETTERS_AND_DIGITS) for s in shingles(words)]
            for *key, doc_id, own in zip(*(batch.column(c).to_pylist() for c in [*place, "doc_id"]), found):
                if key != at:
                    yield _pairs(ids, linked(sets, rare.value, threshold))
                    at, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(own)
        yield _pairs(ids, linked(sets, rare.value, threshold))

    return (
        dealt.join(compared.select("doc_id", "text"), "doc_id")
        .repartition(*place).sortWithinPartitions(*place)
        .mapInArrow(compare, "doc_id long, other_id long")
        .checkpoint()
    )


def _pairs(ids: list[int], others: np.ndarray) -> pa.RecordBatch:
    ids = np.array(ids, dtype=np.int64)
    apart = np.flatnonzero(others != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[apart]), pa.array(ids[others[apart]])], names=["doc_id", "other_id"])


def linked(sets: list[tuple[np.ndarray, np.ndarray]], rare: np.ndarray, threshold: float) -> np.ndarray:
    """For each text the first one that links of ``threshold`` or more lead to.

    The weight that two texts share is an inner product: a shingle's n-th occurrence adds the same to all
    texts that have n of it. Shingles in many texts are multiplied as matrices, others pair by pair.
    """
    n = len(sets)
    if n < 2:
        return np.arange(n)
    owner = np.repeat(np.arange(n), [len(found) for found, _ in sets])
    every, times = (np.concatenate(part) for part in zip(*sets))
    totals = np.bincount(owner, _weights(every, times, rare), minlength=n)
    _, column, spread = np.unique(every, return_inverse=True, return_counts=True)
    use = spread[column] > 1
    owner, column, times, rarities = owner[use], column[use], times[use], rare[_bucket(every[use])]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + 1
    owner, column = np.repeat(owner, times), np.repeat(column, times)
    added = np.repeat(rarities, times) * np.where(nth > 1, np.log(nth / np.maximum(nth - 1, 1)), 1)
    order = np.lexsort((owner, nth, column))
    owner, column, nth, added = owner[order], column[order], nth[order], added[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (column[1:] != column[:-1]) | (nth[1:] != nth[:-1])
    column = np.cumsum(new) - 1
    many = np.bincount(column)[column] > _FEW if len(column) else new

    shared = np.zeros(n * n)
    few_owner, few_column, few_added = owner[~many], column[~many], added[~many]
    for step in range(1, _FEW):
        same = np.flatnonzero(few_column[step:] == few_column[:-step])
        shared += np.bincount(few_owner[same] * n + few_owner[same + step], few_added[same], minlength=n * n)
    shared = shared.reshape(n, n)
    shared += shared.T
    _, dense = np.unique(column[many], return_inverse=True)
    for start in range(0, dense.max(initial=-1) + 1, BLOCK_TEXTS):
        part = slice(*np.searchsorted(dense, [start, start + BLOCK_TEXTS]))
        matrix = np.zeros((n, BLOCK_TEXTS))
        matrix[owner[many][part], dense[part] - start] = np.sqrt(added[many][part])
        shared += matrix @ matrix.T
    near = shared >= (threshold - 1e-9) * (totals[:, None] + totals - shared)
    near &= totals > 0
    np.fill_diagonal(near, True)
    first = np.arange(n)
    while True:
        nearer = np.where(near, first, n).min(axis=1)
        if np.array_equal(nearer, first):
            return first
        first = nearer


def keep_one(docs: DataFrame, threshold: float = 0.8, newest: bool = False, earlier: DataFrame | None = None) -> DataFrame:
    """``docs`` with one document of each class: that with the smallest id, or the largest if ``newest``.

    ``earlier`` may hold the documents as they were before they were edited. Two documents are then also
    near copies if their earlier texts are. Of rows with the same ``doc_id`` one stays. Rows
    without a ``doc_id`` all stay.
    """
    found = classes(docs, threshold, earlier)
    if earlier is not None:
        found = found.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    found = found.checkpoint()
    keepers = found.groupBy("class_id").agg((F.max if newest else F.min)("doc_id").alias("doc_id"))
    copies = found.select("doc_id").join(keepers, "doc_id", "left_anti").checkpoint()
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("doc_id")
    # Only documents that may have to go are moved.
    doubtful = F.col("doc_id").isNotNull() & likely_in(copies.unionByName(repeated).checkpoint())
    kept = docs.where(doubtful).join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.where(~doubtful))
