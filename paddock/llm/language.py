"""A class-based bigram language model over a whole corpus.

Words belong to classes. A word's probability is that of its class after the class of the
word before, times that of the word inside its class. Classes come from exchange
clustering, in two steps. The first places the very commonest words, one by one, and all
others in groups by their last letters. From there on every word that occurs often enough to
know its neighbours moves by itself: in each sweep Spark sums how often it stands next to
each class, and it goes to the class that predicts these neighbours best. Only rarer words
stay with their group. Words keep their own counts, however rare.

Spark holds the counts of all words as a table. Tasks that score texts hold those of the
words with a class of their own and of the commonest others, which cover most of a text, and
pass the rest on to a join with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.llm.hashing import NOT_SPACE, Words, scramble, words_of
from paddock.session import use_checkpoint_dir

END = 0  # the token after each text, as a word and as a type
ENDINGS = 512
_FLUSH_WORDS = 1 << 22
_SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)


def endings(words: Words) -> np.ndarray:
    """The group of each word by its last three bytes."""
    if not len(words.starts):
        return np.empty(0, dtype=np.int64)
    length, key = words.ends - words.starts, np.zeros(len(words.starts), dtype=np.uint64)
    for back in range(1, 4):
        byte = _SMALL[words.data[np.maximum(words.ends - back, 0)]]
        key = key * np.uint64(256) + np.where(length >= back, byte, np.uint64(0))
    return (scramble(key + np.uint64(1)) % np.uint64(ENDINGS)).astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash), ``ending`` and ``n`` for every different token of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, groups, texts, held = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            word, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            columns = [word.view(np.int64), np.concatenate(groups)[first], n]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["word", "ending", "n"])

        for batch in batches:
            texts += len(batch)
            for _, _, words in words_of(batch.column("text"), NOT_SPACE):
                hashes.append(words.hashes())
                groups.append(endings(words))
                held += len(hashes[-1])
                if held > _FLUSH_WORDS:
                    yield flush()
                    hashes, groups, held = [], [], 0
        if held:
            yield flush()
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (END, ENDINGS, texts)], names=["word", "ending", "n"])

    found = docs.select("text").mapInArrow(count, "word long, ending long, n long")
    return found.groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class Types:
    """The commonest words, sorted by hash, with their counts and types.

    There are ``number`` types, 0 for the end of a text. Words with type -1, and those that
    are not here, have the type of their ending.
    """

    words: np.ndarray
    counts: np.ndarray
    types: np.ndarray
    by_ending: np.ndarray
    number: int

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each word stands in the table, -1 for words it lacks."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def sequence(self, words: Words, places: np.ndarray) -> np.ndarray:
        """The types of all tokens in order, with an end before the first text and after each."""
        single = np.where(places >= 0, self.types[places], -1) if len(self.words) else places
        types = np.where(single >= 0, single, self.by_ending[endings(words)])
        return np.append(END, np.insert(types, words.first[1:], END))


def _gain(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Put types into classes so that class bigrams predict the type bigrams well.

    ``bigrams[a, b]`` counts ``b`` after ``a``. Type 0 keeps class 0 for itself. Types go in
    order of frequency, each to the class with the highest likelihood, given all others.
    """
    bigrams = bigrams.astype(np.float64)
    types = len(bigrams)
    order = np.argsort(-(bigrams.sum(axis=0) + bigrams.sum(axis=1)), kind="stable")
    order = order[order != END]
    own = np.zeros(types, dtype=np.int64)
    own[order] = 1 + np.arange(types - 1) % (classes - 1)
    member = np.eye(classes)[own]
    table = member.T @ bigrams @ member

    for _ in range(sweeps):
        moves = 0
        for t in order:
            after, before = bigrams[t] @ member, bigrams[:, t] @ member
            twice, old = bigrams[t, t], own[t]
            if not after.any() and not before.any():
                continue
            after[old] -= twice
            before[old] -= twice
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            rows, columns, corner = _gain(table), table.T, np.diag(table)
            change = (_gain(table + after) - rows).sum(axis=1) + (_gain(columns + before) - rows.T).sum(axis=1)
            change += _gain(corner + after + before + twice) - _gain(corner + after) - _gain(corner + before) + _gain(corner)
            left, right = table.sum(axis=1) + before, table.sum(axis=0) + after
            change -= _gain(left + after.sum() + twice) - _gain(left) + _gain(right + before.sum() + twice) - _gain(right)
            new = 1 + int(np.argmax(change[1:]))
            table[new] += after
            table[:, new] += before
            table[new, new] += twice
            member[t, old], member[t, new], own[t] = 0, 1, new
            moves += new != old
        if moves <= types // 200:
            break
    return own


@dataclass
class Model:
    """A trained model; ``counts`` is the table of all words, the rest goes to the tasks."""

    counts: DataFrame
    types: Types  # the classes of words
    transitions: np.ndarray  # log10 probability of a class after a class
    sizes: np.ndarray  # log10 of the smoothed number of tokens in each class
    tokens: int
    words: int
    texts: int


def train(docs: DataFrame, classes: int = 64, singles: int = 511, common: int = 1 << 17, least: int = 20, sweeps: int = 3) -> Model:
    """Train on the ``text`` of all ``docs``.

    Tokens are stretches without ASCII white space, ASCII capitals made small, and an end for
    each text. The first ``singles`` words are placed one by one, then all that occur ``least``
    times or more move by themselves, in up to ``sweeps`` sweeps. These words and the ``common``
    commonest travel to the tasks.
    """
    spark = docs.sparkSession
    use_checkpoint_dir(spark)
    counts = word_counts(docs).checkpoint()
    by_ending = np.zeros((2, ENDINGS + 1), dtype=np.int64)
    for ending, n, words in counts.groupBy("ending").agg(F.sum("n"), F.count("n")).collect():
        by_ending[:, ending] = n, words
    top = _commonest(counts.where(F.col("word") != END), common, least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    types = np.full(len(top), -1)
    types[:singles] = 1 + np.arange(min(singles, len(top)))
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    n, ending = top["n"].to_numpy(np.int64)[order], top["ending"].to_numpy(np.int64)[order]
    known = Types(hashes[order], n, types[order], 1 + singles + np.arange(ENDINGS), 1 + singles + ENDINGS)

    shared = spark.sparkContext.broadcast(known)
    bigrams = np.zeros((known.number, known.number), dtype=np.int64)
    cells = docs.select("text").mapInArrow(_type_bigrams(shared), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    bigrams.flat[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy(np.int64)
    own = exchange(bigrams, classes)
    first = np.where(known.types >= 0, own[known.types], np.where(n >= least, own[known.by_ending[ending]], -1))
    known, table = refine(docs, Types(known.words, n, first, own[known.by_ending], classes), sweeps)
    table = table + 0.5

    # Tokens and different words of each class: of its own words, and of what its endings have besides.
    moved = known.types >= 0
    sizes, others = np.zeros((2, classes)), by_ending[:, :ENDINGS].copy()
    sizes[:, END] = by_ending[:, ENDINGS]
    for size, other, of_word in zip(sizes, others, (n, np.ones_like(n))):
        np.subtract.at(other, ending[moved], of_word[moved])
        np.add.at(size, known.types[moved], of_word[moved])
        np.add.at(size, known.by_ending, other)
    tokens, words = sizes
    return Model(
        counts,
        known,
        np.log10(table / table.sum(axis=1, keepdims=True)),
        np.log10(tokens + 0.5 * (words + 1)),
        int(by_ending[0].sum()),
        int(by_ending[1].sum()),
        int(by_ending[0, ENDINGS]),
    )


def refine(docs: DataFrame, known: Types, sweeps: int) -> tuple[Types, np.ndarray]:
    """Move words between classes, each by its own neighbours in ``docs``.

    ``known`` has the classes to start from; words with type -1 stay with their ending. All
    words of a sweep move at once, so a sweep that makes the texts less likely is taken back.
    Returns the classes and how often each follows each.
    """
    spark, best = docs.sparkSession, None
    for sweep in range(sweeps + 1):
        shared = spark.sparkContext.broadcast(known)
        found = docs.select("text").mapInArrow(_neighbours(shared, sweep < sweeps), "place long, cells array<long>").checkpoint()
        cell = F.explode("cells").alias("cell")
        pairs = found.where(F.col("place") < 0).select(cell).groupBy((F.col("cell") % known.number**2).alias("pair"))
        sums = pairs.agg(F.sum(F.floor(F.col("cell") / known.number**2)).alias("n")).toPandas()
        table = np.zeros((known.number, known.number))
        table.flat[sums["pair"].to_numpy(np.int64)] = sums["n"].to_numpy(np.float64)
        likelihood = _gain(table).sum() - _gain(table.sum(axis=0)).sum() - _gain(table.sum(axis=1)).sum()
        if best and likelihood <= best[0]:
            break
        best = likelihood, known, table
        if sweep == sweeps:
            break
        moves = found.where(F.col("place") >= 0).repartition("place").mapInArrow(_moves(shared, table), "place long, class long").toPandas()
        if moves.empty:
            break
        types = known.types.copy()
        types[moves["place"].to_numpy(np.int64)] = moves["class"].to_numpy(np.int64)
        known = replace(known, types=types)
    return best[1:]


def _neighbours(shared, each_word: bool):
    """Counts of the classes before and after each word with a class of its own, by its place,
    and of all pairs of classes, at place -1. A cell and its count make one number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        classes, pairs, keys, held = known.number, np.zeros(known.number**2, dtype=np.int64), [], 0

        def rows(places: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.diff(places, prepend=-2))
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(places)), pa.int32()), pa.array(cells))
            return pa.RecordBatch.from_arrays([pa.array(places[starts]), lists], names=["place", "cells"])

        def flush() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(keys), return_counts=True)
            return rows(key // (2 * classes), key % (2 * classes) + 2 * classes * n)

        for batch in batches:
            for _, _, words in words_of(batch.column("text"), NOT_SPACE):
                places = known.places(words.hashes())
                own = known.sequence(words, places)
                pairs += np.bincount(own[:-1] * classes + own[1:], minlength=len(pairs))
                if not each_word or not len(known.words):
                    continue
                at = np.arange(1, len(places) + 1) + np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                moving = (places >= 0) & (known.types[places] >= 0)
                at, places = at[moving], places[moving] * (2 * classes)
                keys += [places + own[at - 1], places + classes + own[at + 1]]
                held += len(at)
                if held > _FLUSH_WORDS:
                    yield flush()
                    keys, held = [], 0
        if held:
            yield flush()
        cells = np.flatnonzero(pairs)
        yield rows(np.full(len(cells), -1), cells + len(pairs) * pairs[cells])

    return count


def _moves(shared, table: np.ndarray):
    """The words that another class suits better, with that class."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, places, cells = shared.value, [], []
        width = 2 * known.number
        for batch in batches:
            lists = batch.column("cells")
            places.append(np.repeat(batch.column("place").to_numpy(), lists.value_lengths().to_numpy()))
            cells.append(lists.flatten().to_numpy())
        if not places:
            return
        cell = np.concatenate(cells)
        place, row = np.unique(np.concatenate(places), return_inverse=True)
        beside = np.bincount(row * width + cell % width, weights=cell // width, minlength=len(place) * width).reshape(-1, width)
        before, after = beside[:, : known.number], beside[:, known.number :]
        follows = np.log((table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True))
        fit = before @ follows + after @ follows.T - np.outer(after.sum(axis=1), np.log(table.sum(axis=0) + 1))
        fit[:, END] = -np.inf
        new, old = fit.argmax(axis=1), known.types[place]
        moved = new != old
        yield pa.RecordBatch.from_arrays([pa.array(place[moved]), pa.array(new[moved])], names=["place", "class"])

    return move


def _commonest(counts: DataFrame, most: int, always: int) -> DataFrame:
    """The words that occur ``always`` times or more, and those above the least frequency, in
    steps of a tenth, that at most ``most`` words reach."""
    step = F.floor(F.log(F.col("n")) * 10)
    reached, least = 0, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        reached += row["count"]
        if reached > most:
            least = row["step"] + 1
            break
    return counts.where((step >= least) | (F.col("n") >= always))


def _type_bigrams(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table = np.zeros(known.number**2, dtype=np.int64)
        for batch in batches:
            for _, _, words in words_of(batch.column("text"), NOT_SPACE):
                types = known.sequence(words, known.places(words.hashes()))
                table += np.bincount(types[:-1] * known.number + types[1:], minlength=len(table))
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table[cells])], names=["cell", "n"])

    return count


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of every text, under the model and under single words.

    ``docs`` has ``text``; its other columns stay. Adds ``n_tokens``, ``n_known`` (tokens seen
    in training), ``base_score`` (by the smoothed shares of single words) and ``score``. A null
    text is an empty one: one token, its end. A word not seen in training counts as the one
    unseen word of its class.
    """
    use_checkpoint_dir(docs.sparkSession)
    light = (model.types, model.transitions, model.sizes)
    shared = docs.sparkSession.sparkContext.broadcast(light)
    added = "_row long, n_tokens long, _known long, _own double, _classes double, _rare array<long>, _times array<long>"
    others = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score")]
    schema = StructType(docs.select(*others).schema.fields + StructType.fromDDL(added).fields)
    rows = docs.select(*others, "text", F.monotonically_increasing_id().alias("_row")).mapInArrow(_scores(shared, others), schema).checkpoint()

    rare = rows.select("_row", F.explode(F.arrays_zip("_rare", "_times")).alias("_w")).select(
        F.col("_row").alias("_of"), F.col("_w._rare").alias("word"), F.col("_w._times").alias("_times")
    )
    n = F.coalesce("n", F.lit(0))
    seen = (
        rare.join(model.counts.select("word", "n"), "word", "left")
        .groupBy("_of")
        .agg(F.sum(F.col("_times") * F.log10(n + 0.5)).alias("_more"), F.sum(F.when(n > 0, F.col("_times")).otherwise(0)).alias("_more_known"))
    )
    own = F.col("_own") + float(np.log10(model.texts + 0.5)) + F.coalesce("_more", F.lit(0.0))
    one = float(np.log10(model.tokens + 0.5 * (model.words + 1)))
    return rows.join(seen, F.col("_row") == F.col("_of"), "left").select(
        *others,
        "n_tokens",
        (F.col("_known") + int(model.texts > 0) + F.coalesce("_more_known", F.lit(0))).alias("n_known"),
        (own - F.col("n_tokens") * one).alias("base_score"),
        (own + F.col("_classes")).alias("score"),
    )


def _scores(shared, others: list[str]):
    names = [*others, "_row", "n_tokens", "_known", "_own", "_classes", "_rare", "_times"]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, transitions, sizes = shared.value
        logs = np.log10(known.counts + 0.5)
        for batch in batches:
            parts = []
            for row, stop, words in words_of(batch.column("text"), NOT_SPACE):
                hashes, texts = words.hashes(), stop - row
                places = known.places(hashes)
                own = known.sequence(words, places)
                steps = transitions[own[:-1], own[1:]] - sizes[own[1:]]
                n = np.diff(words.first)
                text = np.repeat(np.arange(texts), n)
                common = places >= 0
                rare = np.stack([text[~common], hashes[~common].view(np.int64)])
                (of, word), times = np.unique(rare, axis=1, return_counts=True) if rare.size else (rare, rare[0])
                edges = np.searchsorted(of, np.arange(texts + 1))
                parts.append(
                    [
                        pa.array(n + 1),
                        pa.array(np.bincount(text[common], minlength=texts)),
                        pa.array(np.bincount(text[common], weights=logs[places[common]], minlength=texts).astype(float)),
                        pa.array(np.bincount(np.repeat(np.arange(texts), n + 1), weights=steps, minlength=texts).astype(float)),
                        pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(word, pa.int64())),
                        pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(times, pa.int64())),
                    ]
                )
            columns = [pa.concat_arrays(c) for c in zip(*parts)]
            if columns:
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], batch.column("_row"), *columns], names=names)

    return scores
