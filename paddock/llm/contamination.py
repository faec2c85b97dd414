"""Search for benchmark texts in training documents.

Benchmark items are cut into windows of consecutive words. Tasks hold the hashes of all
windows, roll over the words of whole documents and confirm each window found by its
words. A benchmark too large for that goes out in parts of bounded size, each in a pass
of its own over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.hashing import LETTERS_AND_DIGITS, runs, words_of
from paddock.session import use_checkpoint_dir

MARKS = ("_words", "_n_hit", "_hits", "_items")

_FILTER_BITS = 20


class Windows:
    """The windows of some benchmark items, looked up by hash."""

    def __init__(self, items: list[tuple[str, str]], length: int):
        self.length = length
        found: dict[int, dict[int, tuple[bytes, set[str]]]] = defaultdict(dict)
        ids = [i for i, _ in items]
        for row, end, words in words_of(pa.array([t for _, t in items], pa.string()), LETTERS_AND_DIGITS):
            hashed = list(runs(words.hashes(), length))
            for item in range(row, end):
                first, last = words.first[item - row], words.first[item - row + 1]
                n = min(length, last - first)
                for at in range(first, last - n + 1) if n else ():
                    window = found[n].setdefault(int(hashed[n - 1][at]), (words.text(at, at + n), set()))
                    window[1].add(ids[item])
        self.found = dict(found)
        self.hashes = {n: np.fromiter(windows, np.uint64, len(windows)) for n, windows in found.items()}
        self.marks = {n: np.zeros(1 << _FILTER_BITS, dtype=bool) for n in found}
        for n, hashes in self.hashes.items():
            self.marks[n][_mark(hashes)] = True

    def search(self, words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words some window covers, and the items found in each text."""
        steps = np.zeros(len(words.starts) + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in range(len(words.first) - 1)]
        left = words.left()
        for n, hashed in enumerate(runs(words.hashes(), self.length), 1):
            if n not in self.found:
                continue
            at = np.flatnonzero(self.marks[n][_mark(hashed)] & (left >= n))
            at = at[np.isin(hashed[at], self.hashes[n])]
            text = np.searchsorted(words.first, at, side="right") - 1
            # Each window is confirmed once for each text that has it, however often it does.
            for i in np.unique(np.stack([text, hashed[at].view(np.int64)]), axis=1, return_index=True)[1] if len(at) else ():
                spelling, own = self.found[n][int(hashed[at[i]])]
                if words.text(at[i], at[i] + n) == spelling:
                    items[text[i]] |= own
                else:
                    same = (text == text[i]) & (hashed[at] == hashed[at[i]])
                    at[same] = -1
            at = at[at >= 0]
            np.add.at(steps, at, 1)
            np.add.at(steps, at + n, -1)
        return np.cumsum(steps[:-1]) > 0, items


def _mark(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - _FILTER_BITS)


def find(docs: DataFrame, benchmark: DataFrame, window: int = 13, most_words: int = 500_000) -> DataFrame:
    """Add to ``docs`` what they share with ``benchmark``.

    ``docs`` has ``text``; ``benchmark`` has ``item_id`` and ``text``. Words are runs of
    ASCII letters, digits and characters outside ASCII, capitals of ASCII made small. A
    window is ``window`` consecutive words of an item, or all words of a shorter one; items
    without words have none. ``_words`` is the number of a document's words, ``_n_hit`` how
    many of them lie in an occurrence of a window, ``_hits`` a bit for each word (null if
    none is hit) and ``_items`` the sorted ids of the items found. Null texts have no words. ``most_words`` bounds the benchmark
    words that a task holds at a time, at less than a kilobyte each; a larger benchmark takes several passes.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-total // (most_words * 6)))
    if passes > 1:
        use_checkpoint_dir(spark)
    found = docs.select(
        *[c for c in docs.columns if c not in MARKS],
        F.lit(0).cast("long").alias("_words"),
        F.lit(0).cast("long").alias("_n_hit"),
        F.lit(None).cast("binary").alias("_hits"),
        F.array().cast("array<string>").alias("_items"),
    )
    for number in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        windows = spark.sparkContext.broadcast([(i if i is not None else "", t) for i, t in own])
        found = found.mapInArrow(_scan(windows, window), found.schema)
        if passes > 1:
            found = found.checkpoint()
            windows.destroy()
    return found


def _scan(items, length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(items.value, length)
        for batch in batches:
            counts, n_hit, hits, ids = [], [], [], []
            before, earlier = batch.column("_hits").to_pylist(), batch.column("_items").to_pylist()
            for row, end, words in words_of(batch.column("text"), LETTERS_AND_DIGITS):
                covered, items_found = windows.search(words)
                for i in range(end - row):
                    own = covered[words.first[i] : words.first[i + 1]]
                    if before[row + i]:
                        own = own | np.unpackbits(np.frombuffer(before[row + i], np.uint8), count=len(own)).astype(bool)
                    counts.append(len(own))
                    n_hit.append(int(own.sum()))
                    hits.append(np.packbits(own).tobytes() if own.any() else None)
                    ids.append(sorted(items_found[i].union(earlier[row + i])))
            new = {
                "_words": pa.array(counts, pa.int64()),
                "_n_hit": pa.array(n_hit, pa.int64()),
                "_hits": pa.array(hits, pa.binary()),
                "_items": pa.array(ids, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(batch.schema.names, batch.columns)], names=batch.schema.names)

    return scan


def verdicts(found: DataFrame, one_in: int = 20) -> DataFrame:
    """Turn the marks of :func:`find` into counts and a verdict for each document.

    Returns the other columns with ``n_words``, ``n_hit`` (words inside a window's
    occurrence), ``n_items``, ``items_sha256`` (of the sorted item ids, comma-joined) and
    ``contaminated``: some word is hit, and at least one word in ``one_in``.
    """
    new = {
        "n_words": F.col("_words"),
        "n_hit": F.col("_n_hit"),
        "n_items": F.size("_items").cast("long"),
        "items_sha256": F.sha2(F.concat_ws(",", "_items"), 256),
        "contaminated": (F.col("_n_hit") > 0) & (F.col("_n_hit") * one_in >= F.col("_words")),
    }
    kept = [c for c in found.columns if c not in (*new, *MARKS)]
    return found.select(*kept, *[c.alias(n) for n, c in new.items()])


def keep_clean(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """``docs`` without those of which one word in ``one_in`` or more stems from ``benchmark``."""
    clean = (F.col("_n_hit") == 0) | (F.col("_n_hit") * one_in < F.col("_words"))
    aside = {c: f"{c}_of_document" for c in MARKS if c in docs.columns}
    found = find(docs.withColumnsRenamed(aside), benchmark, window).where(clean).drop(*MARKS)
    return found.withColumnsRenamed({new: old for old, new in aside.items()}).select(*docs.columns)
