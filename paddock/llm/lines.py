"""Removal of lines that many documents share.

Every long line becomes a 128-bit key. The keys are dealt out by range, sorted by
key, then document (newest first), then position, and each task streams over its
range: the first document of a key keeps the line, later ones lose it once a third
document shows up. A key that holds a large part of all lines spreads over several
ranges, so no task gets all of it. Such a key crosses range borders; a task reports
what it saw of its first and last key, at most two rows, and these reports settle
the lines that one task alone can't judge.

The answer is small: for each document that loses lines, a compressed bitmap of the
lines it keeps. Texts don't move until :func:`drop_lines` applies the bitmaps.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from paddock.session import use_checkpoint_dir

ASCII_SPACE = " \t\n\v\f\r"

_LINES = "high long, low long, doc_id long, text_key long, line int, n_lines int"
_FOUND = "high long, low long, doc_id long, text_key long, line int, n_lines int, documents long"


def line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """For each document that loses lines, which lines it keeps.

    ``docs`` has ``doc_id`` and ``text``. A line's key is the line without ASCII white
    space at its ends and with ASCII capitals made small. Keys of ``min_chars``
    characters or more that occur in ``min_docs`` documents or more (two at least) lose
    all their lines but those of the document with the largest id.

    Returns ``doc_id``, ``text_key`` (the text's xxhash64), ``n_dropped`` and ``keep``, a
    compressed bitmap for :func:`drop_lines`. Rows with the same ``doc_id`` count as one
    document. Rows without a ``doc_id`` neither lose lines nor count. Null and empty texts
    have one empty line. An empty table gives an empty one.
    """
    use_checkpoint_dir(docs.sparkSession)
    order = ["high", "low", F.desc("doc_id")]
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )
    found = (
        texts.mapInArrow(_line_keys(min_chars), _LINES)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "text_key", "line")
        .mapInArrow(_first_occurrences(max(min_docs, 2)), _FOUND)
        .checkpoint()
    )
    # Two rows for each range at most, however many lines there are.
    borders = (
        found.where(F.col("line") < 0)
        .groupBy("high", "low")
        .agg(F.sum("documents").alias("_documents"), F.max("doc_id").alias("_keeper"))
    )
    unsettled = found.where((F.col("line") >= 0) & F.col("documents").isNull())
    settled = unsettled.join(F.broadcast(borders), ["high", "low"]).where(
        (F.col("_documents") >= max(min_docs, 2)) & (F.col("doc_id") != F.col("_keeper"))
    )
    columns = ["doc_id", "text_key", "line", "n_lines"]
    dropped = found.where((F.col("line") >= 0) & F.col("documents").isNotNull()).select(columns).unionByName(settled.select(columns))
    return (
        dropped.groupBy("doc_id", "text_key")
        .agg(F.first("n_lines").alias("n_lines"), F.collect_set("line").alias("lines"))
        .select("doc_id", "text_key", F.size("lines").alias("n_dropped"), _pack("n_lines", "lines").alias("keep"))
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame, dropped: str | None = None) -> DataFrame:
    """``docs`` with the lines of ``text`` that :func:`line_bitmaps` keeps.

    Other columns stay as they are. ``dropped`` names a column to add with the number of
    lines that each document lost.
    """
    marks = bitmaps.select(
        F.col("doc_id").alias("_line_doc"), F.col("text_key").alias("_line_text"), F.col("n_dropped").alias("_line_lost"), F.col("keep").alias("_line_keep")
    ).hint("shuffle_hash")
    marked = docs.join(marks, (docs["doc_id"] == F.col("_line_doc")) & (F.xxhash64(docs["text"]) == F.col("_line_text")), "left")
    kept = _apply(F.when(F.col("_line_keep").isNotNull(), docs["text"]), F.col("_line_keep"))
    columns = [F.coalesce(kept, docs["text"]).alias("text") if c == "text" else docs[c] for c in docs.columns]
    lost = [F.coalesce("_line_lost", F.lit(0)).cast("long").alias(dropped)] if dropped else []
    return marked.select(*columns, *lost)


def _line_keys(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, numbers, counts = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                lines = (text.as_py() or "").split("\n")
                for number, line in enumerate(lines):
                    key = line.strip(ASCII_SPACE)
                    if len(key) >= min_chars:
                        digests.append(hashlib.blake2b(key.encode("utf-8", "replace").lower(), digest_size=16).digest())
                        rows.append(row)
                        numbers.append(number)
                        counts.append(len(lines))
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            ids = batch.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *ids.columns, pa.array(numbers, pa.int32()), pa.array(counts, pa.int32())],
                names=["high", "low", "doc_id", "text_key", "line", "n_lines"],
            )

    return keys


def _first_occurrences(min_docs: int):
    """Stream over one range of sorted keys.

    Emits a line to drop with ``documents`` set, a line that other ranges must settle with
    ``documents`` null, and for the first and last key a report with ``line`` -1: how many
    documents of this range hold it and the largest id among them.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = keeper = doc = None
        documents, waiting, is_first = 0, [], True
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:2] != key:
                    if key is not None and is_first:
                        out.append((*key, keeper, 0, -1, 0, documents))
                        is_first = False
                    key, keeper, doc, documents, waiting = row[:2], row[2], row[2], 1, []
                elif row[2] != doc:
                    doc, documents = row[2], documents + 1
                if is_first:  # its earlier documents may be in the range before
                    out.append((*row, None))
                elif documents >= min_docs:
                    out += [(*earlier, documents) for earlier in waiting]
                    waiting = []
                    out.append((*row, documents))
                elif doc != keeper:
                    waiting.append(row)
            yield _rows(out)
        if key is not None:
            yield _rows([(*row, None) for row in waiting] + [(*key, keeper, 0, -1, 0, documents)])

    return stream


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    names = ["high", "low", "doc_id", "text_key", "line", "n_lines", "documents"]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


@F.pandas_udf(BinaryType())
def _pack(n_lines: pd.Series, lines: pd.Series) -> pd.Series:
    def pack(n: int, gone: np.ndarray) -> bytes:
        keep = np.ones(n, dtype=bool)
        keep[gone] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(n, gone) for n, gone in zip(n_lines, lines)], dtype=object)


@F.pandas_udf(StringType())
def _apply(text: pd.Series, keep: pd.Series) -> pd.Series:
    def kept(value: str, bitmap: bytes) -> str:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))
        return "\n".join(line for line, stays in zip(value.split("\n"), bits) if stays)

    return pd.Series([None if b is None else kept(t, b) for t, b in zip(text, keep)], dtype=object)
