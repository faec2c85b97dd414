"""Operators on documents against plain Python versions. All texts are made up for the tests."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from paddock.llm import contamination, duplicates, language, lines, mixing, quality, tokens
from paddock.llm.hashing import LETTERS_AND_DIGITS, words_of

SPACE = " \t\n\v\f\r"
LONG = "a line that many documents carry"
DOCS = "doc_id long, text string, source string, n_words string, score string"


def low(text):
    return text.encode().lower().decode()


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text or ""))


def sentence(seed, n):
    chance = np.random.default_rng(seed)
    return " ".join("".join(chance.choice(list("abcdeé"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = sentence(1, 120).split()
    near = base.copy()
    near[60] = "changed"
    far = base[:60] + sentence(2, 60).split()
    texts = [
        " ".join(base), " ".join(near), " ".join(far), " ".join(base).upper().replace("É", "é") + "!",
        None, "", "   ", "one two", "One, two.", f"{LONG}\nx", f"  {LONG.upper()}\t\n{LONG}\ny", f"y\n{LONG}", f"{LONG}",
        "short\n" * 5, sentence(3, 30_000), "\n".join([LONG, sentence(4, 40)]),
    ]
    rows = [(i, t, ("b", None, "a", "ü")[i % 4], "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, LONG, "a", None, None)], DOCS)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_word_hashes_tell_words_apart(rows):
    texts = [t for _, t in rows]
    seen, counts = {}, []
    for _, _, found in words_of(pa.array(texts), LETTERS_AND_DIGITS):
        counts += np.diff(found.first).tolist()
        for i, h in enumerate(found.hashes()[:5000]):
            assert seen.setdefault(int(h), found.text(i, i + 1)) == found.text(i, i + 1)
    assert counts == [len(words(t)) for t in texts]
    assert len(set(seen.values())) == len(seen)


def test_lines_stay_in_the_newest_document(docs, rows):
    holders = defaultdict(set)
    key = lambda line: low(line.strip(SPACE))
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(line.strip(SPACE)) >= 20:
                holders[key(line)].add(doc)
    gone = lambda doc, line: doc is not None and len(holders[key(line)]) >= 3 and doc != max(holders[key(line)])
    expected = [(d, t if t is None else "\n".join(x for x in t.split("\n") if not gone(d, x))) for d, t in rows]
    kept = lines.drop_lines(docs, lines.line_bitmaps(docs))
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(expected)


def test_a_line_that_fills_several_ranges(spark):
    many = spark.range(3000).selectExpr("id as doc_id", f"concat('{LONG}\\nown ', id) as text")
    bitmaps = lines.line_bitmaps(many)
    assert bitmaps.count() == 2999 and bitmaps.agg({"doc_id": "max"}).first()[0] == 2998


def test_near_duplicates(docs):
    found = dict(duplicates.classes(docs).collect())
    assert found[0] == found[1] == found[3] == 0
    assert found[2] == 2 and found[7] == found[8] == 7
    assert found[4] == 4 and found[5] == 5 and found[6] == 6 and found[None] is None
    kept = duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert {1, 3, 8}.isdisjoint(r.doc_id for r in kept.collect()) and kept.where("doc_id = 0").count() == 1


def test_benchmark_words(spark, docs, rows):
    items = [("q1", sentence(1, 40)), ("q2", "One two"), ("q3", None), ("q4", "..."), ("q5", " ".join(sentence(3, 30_000).split()[500:513]))]
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        n = min(13, len(own))
        for at in range(len(own) - n + 1) if n else ():
            windows[tuple(own[at : at + n])].add(item)
    expected = Counter()
    for doc, text in rows:
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(own) - n + 1):
                if tuple(own[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found |= windows[tuple(own[at : at + n])]
        expected[doc, len(own), len(hit), len(found), bool(hit) and 20 * len(hit) >= len(own)] += 1
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for most in (5_000_000, 20):  # at once, and in several passes
        out = contamination.verdicts(contamination.find(docs, benchmark, most_words=most)).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in out) == expected
    assert contamination.keep_clean(docs, benchmark).columns == docs.columns


def test_quality_on_held_out_texts(spark):
    good = [(i, sentence(i, 60), 1) for i in range(120)]
    bad = [(1000 + i, " ".join(w + "###" for w in sentence(i, 60).split()), 0) for i in range(120)]
    table = spark.createDataFrame(good + bad + [(5000, None, None)], "doc_id long, text string, quality int")
    model = quality.learn(table, table.where("doc_id % 2 = 0").select("doc_id", "quality"))
    out = quality.score(table, model).where("doc_id % 2 = 1").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in out) >= 0.98 * len(out)
    assert quality.score(table.where("doc_id = 5000"), model).first().score == 0.5
    untaught = quality.learn(table, table.where("false").select("doc_id", "quality"))
    assert quality.keep_good(table, untaught).count() == table.count()


def test_likelihood_counts_every_word(spark, docs, rows):
    model = language.train(docs.where("doc_id % 3 > 0"), classes=8, singles=20, common=50)
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", low(text or "")) + [None]
    counts = Counter(w for d, t in rows if d is not None and d % 3 for w in split(t))
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = Counter()
    for doc, text in rows:
        own = split(text)
        expected[doc, len(own), sum(counts[w] > 0 for w in own), round(sum(math.log10((counts[w] + 0.5) / total) for w in own), 3)] += 1
    out = language.score(docs, model).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in out) == expected
    assert all(r.score < 0 for r in out)


def test_exchange_finds_words_that_follow_alike():
    chance = np.random.default_rng(5)
    table = np.zeros((21, 21), dtype=int)
    for _ in range(5000):  # words of one half follow those of the other
        a, b = chance.integers(1, 11), chance.integers(11, 21)
        table[a, b] += 1
        table[b, a] += 1
    own = language.exchange(table, 3)
    assert len(set(own[1:11])) == len(set(own[11:])) == 1 and own[1] != own[11] and own[0] == 0


def test_words_with_one_ending_get_classes_by_their_neighbours(spark):
    chance = np.random.default_rng(8)
    name = lambda kind, i: f"{kind}{i}same"  # two kinds of words take turns; all end alike
    texts = [(" ".join(name("ab"[at % 2], chance.integers(40)) for at in range(60)),) for _ in range(200)]
    model = language.train(spark.createDataFrame(texts, "text string"), classes=4, singles=4)
    tokens = words_of(pa.array([name(kind, i) for kind in "ab" for i in range(40)]), language.NOT_SPACE)
    hashes = np.concatenate([found.hashes() for _, _, found in tokens])
    own = model.types.types[model.types.places(hashes)]
    assert own.min() > 0 and not set(own[:40]) & set(own[40:])


def test_token_counts_equal_a_unigram_tokenizer(docs, rows):
    pieces = [("▁", -2.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -4.0), ("abc", -5.0), ("c", -3.0), ("de", -2.5), ("é", -3.0), ("▁▁", -3.0)]
    by_bytes = [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    judge = Tokenizer(models.Unigram([("<unk>", 0.0), *by_bytes, *pieces], 0, True))
    texts = [t for _, t in rows if t] + ["abcab  ab", "▁a\x00字😀", "ab" * 500]
    counter = tokens.Counter(pieces)
    for text in texts:
        assert counter.of_text(text) == len(judge.model.tokenize("▁" + text.replace(" ", "▁")))
    assert counter.of_text(None) == counter.of_text("") == 0
    out = tokens.count_tokens(docs, pieces).collect()
    assert Counter(map(tuple, out)) == Counter((d, counter.of_text(t)) for d, t in rows)


def test_mix_meets_targets(docs):
    out = mixing.mix(docs, block_words=4).collect()
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs, block_words=4).collect()))
    assert len(out) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in out)
    taken = Counter()
    for r in out:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(t - target) <= 4 for (_, target), t in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(1.5 * sum(size for size, _ in taken))
    assert mixing.mix(docs.where("text = ''")).first().taken == 0
    with pytest.raises(ValueError):
        mixing.mix(docs, share=2.0)


def test_blocks_go_to_the_highest_quotients(spark):
    claims = [int(x) for x in np.random.default_rng(3).integers(0, 500, 12)]
    for seats in (0, 1, 5, 40, 333):
        held = [0] * len(claims)
        for _ in range(seats):
            held[max(range(len(claims)), key=lambda i: (claims[i] / (2 * held[i] + 1), -i))] += 1
        table = spark.createDataFrame([(i, c, seats) for i, c in enumerate(claims)], "k int, claim long, seats long")
        out = {r.k: r.blocks for r in mixing.apportion(table, [], "k", "claim", "seats", "blocks").collect()}
        assert [out[i] for i in range(len(claims))] == held


def test_empty_tables(docs):
    none = docs.where("false")
    assert lines.drop_lines(none, lines.line_bitmaps(none)).count() == 0
    assert duplicates.classes(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert language.score(none, language.train(none, classes=4, singles=5)).count() == 0
    assert quality.keep_good(none, quality.learn(none, docs.selectExpr("doc_id", "1 as quality"))).count() == 0
    assert contamination.keep_clean(docs, none.selectExpr("source as item_id", "text")).count() == docs.count()
