"""Near-duplicate classes against a comparison of all pairs. All texts are made up for the tests."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from paddock.llm import duplicates
from paddock.llm.hashing import LETTERS_AND_DIGITS, words_of

LETTERS = list("abcdefghij")


def words(chance, n):
    return ["".join(chance.choice(LETTERS, 6)) for _ in range(n)]


def shingled(texts):
    return [s for _, _, found in words_of(pa.array(texts), LETTERS_AND_DIGITS) for s in duplicates.shingles(found)]


def slow_classes(texts, threshold, rare):
    sets, first = shingled(texts), list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if duplicates.similarity(sets[i], sets[j], rare) >= threshold:
            a, b = sorted((first[i], first[j]))
            first = [a if f == b else f for f in first]
    return first


@pytest.fixture(scope="module")
def families():
    """Texts that were copied again and again, each time with some words changed."""
    chance, texts = np.random.default_rng(11), []
    for size in (60, 300, 900):
        family = [words(chance, size)]
        for _ in range(60):
            copy = list(family[chance.integers(len(family))])
            for at in chance.integers(0, size, max(1, int(size * chance.choice([0.01, 0.03, 0.06])))):
                copy[at] = words(chance, 1)[0]
            family.append(copy)
        texts += [" ".join(t) for t in family]
    return [*texts, "one two three four five six", "one two one two one two one two one two", " ".join(["again"] * 400), " ".join(["again"] * 380), "", " "]


@pytest.mark.parametrize("few", [1, 8, 10_000])
def test_links_in_a_block(monkeypatch, families, few):
    monkeypatch.setattr(duplicates, "_FEW", min(few, 300))
    rare = np.random.default_rng(2).uniform(1, 2, 1 << 16).astype(np.float32)
    assert duplicates.linked(shingled(families), rare, 0.8).tolist() == slow_classes(families, 0.8, rare)


def test_classes_equal_all_pairs(spark, families):
    docs = spark.createDataFrame(list(enumerate(families)), "doc_id long, text string").repartition(6)
    got = {r.doc_id: r.class_id for r in duplicates.classes(docs).collect()}
    assert [got[i] for i in range(len(families))] == slow_classes(families, 0.8, duplicates.rarity(docs))


def test_pairs_on_one_template(spark):
    chance, rows, pairs = np.random.default_rng(1), [], 1500  # more texts than a block takes
    template = words(chance, 255)
    for pair in range(pairs):
        text = [*template[:100], *words(chance, 45), *template[100:]]
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join([*text[:120], "changed", *text[121:]]))]
    got = {r.doc_id: r.class_id for r in duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()}
    assert [i for i in range(pairs) if got[2 * i] != got[2 * i + 1]] == [] and len(set(got.values())) == pairs


def test_near_copies_leave_the_pipeline_once(spark, scratch):
    """Line removal guts near copies; the stage after it must still know them."""
    chance, rows = np.random.default_rng(5), []
    for group in range(20):
        lines = [" ".join(words(chance, 12)) for _ in range(40)]
        for copy in range(4):
            changed = [*lines[:copy], " ".join(words(chance, 12)), *lines[copy + 1 :]]
            rows.append((group * 4 + copy, "\n".join(changed), "en", "web", 0))
    rows.append((99, "\n".join(" ".join(words(chance, 12)) for _ in range(5)), "en", "web", 0))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    shorter = corpus_pipeline.line_dedup(spark, docs, scratch).checkpoint()
    kept = corpus_pipeline.near_duplicates(spark, shorter, scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(3, 80, 4), 99] and kept.columns == docs.columns
    assert {len(r.text.split("\n")) for r in kept.where("doc_id < 80").collect()} == {40}


@pytest.mark.parametrize("most_bits", [1 << 16, 1 << 26])
def test_likely_rows_hold_all_wanted(spark, most_bits):
    rows = spark.range(200_000).selectExpr("id * 7 - 5000 AS doc_id")
    wanted = rows.where("doc_id % 11 = 0").checkpoint()
    found = rows.where(duplicates.likely_in(wanted, most_bits))
    assert found.join(wanted, "doc_id", "left_semi").count() == wanted.count()
    assert found.count() < (0.2 if most_bits > 1 << 20 else 0.5) * rows.count()
    assert rows.where(duplicates.likely_in(wanted.where("false"))).count() == 0
