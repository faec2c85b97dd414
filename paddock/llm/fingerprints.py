"""Fingerprints of documents that stay alike when a text is edited.

All triplets of bytes, three apart, are hashed into 256 buckets and counted. A fingerprint
says in which quarter of its text's counts each bucket lies, and how long the text is. An
edit moves few counts across a quartile, so the difference between two fingerprints grows
with the share of text that differs. Fingerprints have a fixed length, whatever the
text's, and can be compared without the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
STEP = 3  # bytes from one byte of a triplet to the next
CHUNK_BYTES = 1 << 20
# Points for buckets whose quarters lie 0, 1, 2 or 3 apart; the first and the last hardly ever
# change places by a small edit.
_POINTS = np.array([0, 1, 2, 6])
# Two unrelated texts differ by this much on average; more counts as no likeness at all.
MOST_POINTS = BUCKETS * 26 / 16
_LENGTH_STEPS = 8  # length codes for each doubling of the length
_HEX = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)


def _counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Triplets in each bucket, one row for each text ``data[bounds[i]:bounds[i + 1]]``."""
    n = len(bounds) - 1
    out = np.zeros(n * BUCKETS, dtype=np.int64)
    for start in range(0, len(data), CHUNK_BYTES):
        part = data[start : start + CHUNK_BYTES + 2 * STEP].astype(np.uint32)
        owner = np.repeat(np.arange(n), np.diff(np.clip(bounds, start, start + len(part))))
        m = len(part) - 2 * STEP
        if m <= 0:
            continue
        mixed = (part[:m] | part[STEP : m + STEP] << np.uint32(8) | part[2 * STEP :] << np.uint32(16)) * np.uint32(0x9E3779B1)
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA77)
        whole = owner[:m] == owner[2 * STEP :]  # not across the end of a text
        out += np.bincount((owner[:m] * BUCKETS + (mixed >> np.uint32(24)))[whole], minlength=len(out))
    return out.reshape(n, BUCKETS)


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, as text of one length; null for null."""
    full = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(full.buffers()[1], dtype=np.int64)[full.offset : full.offset + len(full) + 1] if len(full) else np.zeros(1, np.int64)
    data = np.frombuffer(full.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    counts = _counts(data, bounds - bounds[0])
    quartiles = np.sort(counts, axis=1)[:, [BUCKETS * q // 4 - 1 for q in (1, 2, 3)]]
    quarters = sum(counts > quartiles[:, q, None] for q in range(3)).astype(np.uint8)
    lengths = np.round(np.log2(1 + np.diff(bounds)) * _LENGTH_STEPS).astype(np.int64)
    codes = np.concatenate([lengths[:, None] >> np.array([8, 4, 0]) & 15, quarters[:, ::2] * 4 + quarters[:, 1::2]], axis=1)
    lines = _HEX[codes].tobytes()
    width = codes.shape[1]
    found = [lines[at : at + width].decode() for at in range(0, len(lines), width)]
    return pa.array(found, pa.string(), mask=np.asarray(texts.is_null()))


def likenesses(one: pa.Array, other: pa.Array) -> pa.Array:
    """How alike the texts of two fingerprints are, from 0 to 1; null if either is null.

    Each bucket adds to a difference by how far apart its quarters are, and the lengths by
    the share that the longer text has more. The difference is capped at ``MOST_POINTS``.
    """
    known = np.asarray(pc.and_(one.is_valid(), other.is_valid()))
    if not known.any():
        return pa.nulls(len(known), pa.float64())
    sides = []
    for side in (one, other):
        raw = np.frombuffer("".join(side.filter(pa.array(known)).to_pylist()).encode(), dtype=np.uint8)
        codes = np.where(raw > 96, raw - 87, raw - 48).reshape(known.sum(), -1).astype(np.int64)
        sides.append((codes[:, :3] @ [256, 16, 1], np.stack([codes[:, 3:] >> 2, codes[:, 3:] & 3], axis=2)))
    (length, quarters), (other_length, other_quarters) = sides
    points = _POINTS[np.abs(quarters - other_quarters)].sum(axis=(1, 2))
    points = points + BUCKETS / 4 * (1 - 2.0 ** (-np.abs(length - other_length) / _LENGTH_STEPS))
    out = np.zeros(len(known))
    out[known] = 1 - np.minimum(points, MOST_POINTS) / MOST_POINTS
    return pa.array(out, mask=~known)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column.

    Equal texts have equal fingerprints. An empty text has one too, which is like that of very
    short texts (under seven bytes no triplet fits); a null text has none. Whole texts count,
    however long; each is read in stretches of ``CHUNK_BYTES``.
    """
    return F.arrow_udf(fingerprints, "string")(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """How alike the texts of two fingerprint columns are, from 0 (unrelated) to 1 (equal digests)."""
    return F.arrow_udf(likenesses, "double")(one, other)
