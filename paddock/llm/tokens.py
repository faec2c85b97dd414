"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer splits a text into the pieces with the highest sum of scores. Only the
number of pieces is wanted, so a Viterbi pass keeps two numbers for each position: the best
score so far and the pieces it took. An Aho-Corasick automaton lists all pieces that end
at a position.

Spaces are written as ``▁``, one more before the text. No piece has ``▁`` after another
character, so stretches from one space to the next are split on their own and remembered:
a corpus has far fewer different words than words. Scores keep the model's single precision, whose
sums are exact in double precision, so a stretch gets the same pieces anywhere in a text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

#: The file in the folder ``TOKENIZER_DIR`` that counts are made with by default.
VOCABULARY = "piece_bpe_32k.model"

_STRETCH = re.compile("▁+[^▁]*")
_REMEMBERED = 1 << 19
_UNKNOWN_PENALTY = 10.0


def load_vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model with their scores, without special and byte pieces.

    A unigram model has log probabilities. Other models only rank their pieces by merge
    order, in whole numbers; there, the piece of rank ``r`` gets the log of ``1 / r``, as word
    counts follow their rank. ``path`` defaults to ``VOCABULARY`` in ``TOKENIZER_DIR``.
    """
    folder = os.environ.get("TOKENIZER_DIR")
    if not (path or folder):
        raise ValueError("pass the path of a SentencePiece model, or set TOKENIZER_DIR to the folder that holds one")
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(folder, VOCABULARY))
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)]
    if all(score == int(score) for _, score in pieces):
        ranked = sorted(pieces, key=lambda p: -p[1])
        pieces = [(piece, -math.log(rank)) for rank, (piece, _) in enumerate(ranked, 1)]
    return [(piece, float(np.float32(score))) for piece, score in pieces]


class Counter(dict):
    """Maps a stretch of text to its number of tokens, working out what it lacks."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if "▁" in piece.lstrip("▁"):
                raise ValueError(f"piece {piece!r} goes beyond a word")
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY

    def __missing__(self, stretch: str) -> int:
        count = self.count(stretch)
        if len(stretch) <= 64:
            self[stretch] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of the best split. Of equal ones, that whose last piece is longest, and so on
        backwards. A character that is no piece costs its UTF-8 bytes in tokens."""
        scores, counts = [0.0], [0]
        ends = self.pieces.iter(text)
        end, match = next(ends, (len(text), None))
        for at, character in enumerate(text):
            best, count, alone = -math.inf, 0, False
            while end == at:  # longest piece first
                length, score = match
                score += scores[at + 1 - length]
                if score > best:
                    best, count = score, counts[at + 1 - length] + 1
                alone = length == 1
                end, match = next(ends, (len(text), None))
            if not alone and scores[at] + self.unknown > best:
                best, count = scores[at] + self.unknown, counts[at] + len(character.encode("utf-8", "replace"))
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > _REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, _STRETCH.findall("▁" + text.replace(" ", "▁"))))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in batches:
            counts = [counter.of_text(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, docs.select("doc_id").schema.add("n_tokens", "long"))
