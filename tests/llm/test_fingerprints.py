"""Fingerprints against a plain count. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paddock.llm import fingerprints as f


def sentence(seed, n):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdeé", k=5)) for _ in range(n))


def plain(text):
    """The fingerprint of a text, triplet by triplet."""
    data, counts = text.encode(), Counter()
    for a, b, c in zip(data, data[f.STEP :], data[2 * f.STEP :]):
        x = (a | b << 8 | c << 16) * 0x9E3779B1 % 2**32
        x = (x ^ x >> 15) * 0x85EBCA77 % 2**32
        counts[x >> 24] += 1
    ranked = sorted(counts[b] for b in range(f.BUCKETS))
    quartiles = [ranked[f.BUCKETS * q // 4 - 1] for q in (1, 2, 3)]
    quarters = [sum(counts[b] > q for q in quartiles) for b in range(f.BUCKETS)]
    return f"{round(np.log2(1 + len(data)) * 8):03x}" + "".join(f"{4 * a + b:x}" for a, b in zip(quarters[::2], quarters[1::2]))


@pytest.mark.parametrize("chunk", [64, 1 << 20])
def test_matches_a_plain_count(monkeypatch, chunk):
    monkeypatch.setattr(f, "CHUNK_BYTES", chunk)
    texts = ["", "a", "short", "seven77", sentence(1, 40), sentence(2, 500), "é" * 300, "", sentence(3, 3)]
    assert f.fingerprints(pa.array([None, *texts, None])[1:-1]).to_pylist() == [plain(t) for t in texts]


def test_edited_texts_stay_alike(spark):
    texts = [sentence(i, n) for i, n in enumerate([30, 100, 1000, 20_000] * 5)]
    edited = [t[: len(t) * 3 // 4] + sentence(i + 100, 20_000)[: len(t) // 4] for i, t in enumerate(texts)]
    rows = [(a, b, c, None) for a, b, c in zip(texts, edited, texts[4:] + texts[:4])]
    made = spark.createDataFrame(rows, "text string, edited string, other string, fingerprint string")
    marks = made.select(*[f.fingerprint(c).alias(c) for c in ("text", "edited", "other")])
    for r in marks.select(f.likeness("text", "text").alias("same"), f.likeness("text", "edited").alias("edited"), f.likeness("text", "other").alias("other")).collect():
        assert r.same == 1 and 1 > r.edited > r.other >= 0


def test_nulls_empty_texts_and_tables(spark):
    made = spark.createDataFrame([(None, ""), ("", ""), (None, None), ("x" * 5_000_000, "")], "text string, other string")
    marks = made.select(f.fingerprint("text").alias("text"), f.fingerprint("other").alias("other"))
    got = [r[0] for r in marks.coalesce(1).select(f.likeness("text", "other")).collect()]
    assert sorted(x is None for x in got) == [False, False, True, True] and 1.0 in got
    assert made.where(F.lit(False)).select(f.fingerprint("text")).collect() == []
