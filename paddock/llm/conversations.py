"""Repair of conversations: the cheapest edits that restore a legal order of roles.

A legal conversation has an optional system turn, then user and assistant turns in
alternation, the assistant last; or it has no turn at all. Turns are kept, given the
other role, deleted or inserted, each at a price. An audit names the edits in order, one
letter each: ``K`` keep, ``R`` change the role, ``D`` delete, ``I`` insert an empty turn.

The search goes through the turns and remembers the cheapest edits for each of the four
states that a legal order can be in. Equally cheap edits are told apart by their letters, which
may first differ thousands of turns back. The edits are therefore kept as linked nodes that share
their beginnings; each node knows its ancestors at distances 1, 2, 4, ... and a rolling hash
of all letters up to it, so that the longest common beginning of two of them is found in
a few steps.

A long conversation is cut into pieces, which tasks search side by side from every state.
The pieces' results are then put together in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.times import WHITE_SPACE
from paddock.session import use_checkpoint_dir

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ENDINGS = ".!?"  # characters that end a whole text
PIECE_TURNS = 4096

# States of a legal order: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
# What a conversation that stops in a state still needs.
_CLOSING = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
_SAME_TURN = ["role", "opening", "digest"]


class Trails:
    """Strings that share their beginnings, each named by the node of its last letter."""

    _BASE, _PRIME = 1_000_003, (1 << 61) - 1

    def __init__(self):
        self.letters, self.lengths, self.hashes, self.ancestors = [""], [0], [0], [[]]

    def add(self, node: int, text: str) -> int:
        for letter in text:
            above, step = [node], 0
            while step < len(self.ancestors[above[-1]]):
                above.append(self.ancestors[above[-1]][step])
                step += 1
            self.letters.append(letter)
            self.lengths.append(self.lengths[node] + 1)
            self.hashes.append((self.hashes[node] * self._BASE + ord(letter)) % self._PRIME)
            self.ancestors.append(above)
            node = len(self.letters) - 1
        return node

    def text(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(out))

    def _start(self, node: int, length: int) -> int:
        """The node of the first ``length`` letters."""
        while self.lengths[node] > length:
            excess = self.lengths[node] - length
            node = self.ancestors[node][excess.bit_length() - 1]
        return node

    def _same(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal; equal hashes are checked letter by letter."""
        if self.hashes[a] != self.hashes[b]:
            return False
        while a != b:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.ancestors[a][0], self.ancestors[b][0]
        return True

    def before(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` sorts before that of ``b``."""
        length = min(self.lengths[a], self.lengths[b])
        x, y = self._start(a, length), self._start(b, length)
        if self._same(x, y):
            return self.lengths[a] < self.lengths[b]
        for step in range(length.bit_length() - 1, -1, -1):
            # Go up while the strings still differ: ends at the first letter that does.
            if step < len(self.ancestors[x]) and not self._same(self.ancestors[x][step], self.ancestors[y][step]):
                x, y = self.ancestors[x][step], self.ancestors[y][step]
        return self.letters[x] < self.letters[y]


def _next_speaker(state: int) -> int:
    return ASSISTANT if state == USER else USER


@cache
def _moves(role: int, truncated: bool, unwanted: bool) -> list[list[tuple[int, int, str]]]:
    """For each state, the states that a turn can lead to, with the cheapest edits for each.

    ``role`` is the state after such a turn, or ``START`` for any other role. More than one
    insertion before a turn only adds to the cost, and one before a deletion sorts after the
    same insertion behind it; neither is ever part of the answer.
    """
    out = []
    for state in STATES:
        found = [(DELETE_COST, DELETE, state)]
        for inserted in ("", INSERT) if not unwanted else ():
            at = _next_speaker(state) if inserted else state
            cost = INSERT_COST * len(inserted) + TRUNCATED_COST * truncated
            found.append((cost + REROLE_COST, inserted + REROLE, _next_speaker(at)))
            if role == _next_speaker(at) or (role == SYSTEM and at == START):
                found.append((cost, inserted + KEEP, role))
        best = {}
        for cost, letters, to in sorted(found, reverse=True):
            best[to] = (to, cost, letters)
        out.append(list(best.values()))
    return out


def cheapest(turns: tuple[tuple[int, bool, bool], ...], start: int) -> dict[int, tuple[int, str]]:
    """Cost and audit of the cheapest edits of some turns, by the state they end in.

    Each turn is its role's state, whether its text is cut off, and whether it has to go.
    """
    trails = Trails()
    best = {start: (0, 0)}
    for turn in turns:
        moves = _moves(*turn)
        reached: dict[int, tuple[int, int, str]] = {}
        for state, (cost, node) in best.items():
            for to, price, letters in moves[state]:
                new, old = (cost + price, node, letters), reached.get(to)
                if old and old[0] == new[0]:
                    old, new = ((c, trails.add(n, more), "") for c, n, more in (old, new))
                    if trails.before(old[1], new[1]):
                        new = old
                elif old and old[0] < new[0]:
                    continue
                reached[to] = new
        best = {to: (cost, trails.add(node, letters)) for to, (cost, node, letters) in reached.items()}
    return {state: (cost, trails.text(node)) for state, (cost, node) in best.items()}


def _search(turns: tuple[tuple[int, bool, bool], ...]) -> list[tuple[int, int, int, str]]:
    return [(start, end, cost, edits) for start in STATES for end, (cost, edits) in cheapest(turns, start).items()]


_search_short = lru_cache(1 << 14)(_search)  # most conversations look like many others


def join_pieces(pieces: Iterable[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and audit of a whole conversation from the edits of its pieces, in order.

    Audits that end in different states differ before either ends, since all of them end with
    the edit of the same turn; their order so far decides between longer ones.
    """
    best = {START: (0, 0, None)}  # cost, place among the audits so far, linked edits
    for piece in pieces:
        reached = {}
        for start, end, cost, edits in piece:
            if start in best:
                so_far, place, trail = best[start]
                new = (so_far + cost, place, edits, trail)
                if end not in reached or new[:3] < reached[end][:3]:
                    reached[end] = new
        order = sorted(reached, key=lambda end: reached[end][1:3])
        best = {end: (reached[end][0], place, (reached[end][3], reached[end][2])) for place, end in enumerate(order)}
    cost, _, state, trail = min((c + INSERT_COST * len(_CLOSING[s]), place, s, t) for s, (c, place, t) in best.items())
    parts = [_CLOSING[state]]
    while trail:
        trail, edits = trail
        parts.append(edits)
    return cost, "".join(reversed(parts))


def _keyed(turns: DataFrame) -> DataFrame:
    """The turns of known conversations with what puts them in order."""
    role, text = (F.coalesce(turns[c], F.lit(" ")) for c in ("role", "text"))
    return turns.where(turns["conv_id"].isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.substring(text, 1, 64).alias("opening"), F.md5(text).alias("digest"), text.alias("text")
    )


def audit(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in order of ``turn``, nulls
    first; those of one number by role and the beginning of their text. A null role or text counts
    as one space. Rows without a ``conv_id`` are left out. A turn counts for its first fault:

    * ``blank``: the text has nothing but white space;
    * ``duplicate``: an earlier turn has the same role and text;
    * ``truncated``: the text does not end in one of ``ENDINGS``.

    Keeping a turn is free, a change of role costs 1, deletion 2 and an insertion 5. Blank and
    duplicate turns must go; a truncated one that stays costs 5 more. Of equally cheap audits
    the one that sorts first counts.

    Returns ``conv_id``, ``gaps`` (numbers missing between the first turn and the last), the
    counts of faults, ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``audit``.
    """
    use_checkpoint_dir(turns.sparkSession)
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    rows = _keyed(turns).select("conv_id", "turn", *_SAME_TURN, ending.alias("ending"))
    # Copies travel as one row, without their text.
    rows = rows.groupBy(rows.columns).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    repeated = (
        rows.groupBy("conv_id", *_SAME_TURN)
        .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("conv_id", *_SAME_TURN, "first")
    )
    seen = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    order = ["conv_id", "turn", *_SAME_TURN]
    ordered = rows.join(repeated, ["conv_id", *_SAME_TURN], "left").withColumn("seen", seen).repartitionByRange(*order).sortWithinPartitions(*order)
    kind = turns.schema["conv_id"].dataType.simpleString()
    pieces = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "ending", "seen", "copies").mapInArrow(
        _pieces, f"conv_id {kind}, part int, piece long, blank long, duplicate long, truncated long, illegal long, first int, last int, "
        "turns long, low long, high long, edits array<struct<start: int, end: int, cost: long, edits: string>>"
    )
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece").mapInArrow(
        _whole, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    )


class _Piece:
    """Consecutive turns of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.numbers = conv_id, [], []
        self.blank = self.duplicate = self.truncated = 0

    def add(self, turn: int | None, initial: str, ending: str, seen: bool, copies: int) -> None:
        role, cut, again = _INITIALS.get(initial, START), ending not in ENDINGS, copies - (not seen)
        if ending:
            self.duplicate += again
            self.truncated += cut and not seen
        else:
            self.blank += copies
        if not seen:
            self.turns.append((role, cut, not ending))
        self.turns += [(role, cut, True)] * again
        if turn is not None and self.numbers[-1:] != [turn]:
            self.numbers.append(turn)

    def row(self, part: int, number: int) -> dict:
        roles = [t[0] for t in self.turns]
        turns = tuple((role, cut and not gone, gone) for role, cut, gone in self.turns)
        found = (_search_short if len(turns) <= 16 else _search)(turns)
        return {
            "conv_id": self.conv_id, "part": part, "piece": number,
            "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated,
            "illegal": sum(pair not in _LEGAL for pair in zip(roles, roles[1:])), "first": roles[0], "last": roles[-1],
            "turns": len(self.numbers), "low": min(self.numbers, default=None), "high": max(self.numbers, default=None),
            "edits": [dict(zip(("start", "end", "cost", "edits"), way)) for way in found],
        }


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the pieces of conversations in a range of sorted turns."""
    part, number, piece, schema = TaskContext.get().partitionId(), 0, None, None
    for batch in batches:
        out = []
        schema = _piece_schema(batch.schema.field("conv_id").type)
        for conv_id, turn, initial, ending, seen, copies in zip(*(c.to_pylist() for c in batch.columns)):
            while copies:
                if piece is None or piece.conv_id != conv_id or len(piece.turns) >= PIECE_TURNS:
                    if piece is not None:
                        out.append(piece.row(part, number))
                        number += 1
                    piece = _Piece(conv_id)
                some = min(copies, PIECE_TURNS)
                piece.add(turn, initial, ending, seen, some)
                copies, seen = copies - some, True
        yield pa.RecordBatch.from_pylist(out, schema)
    if piece is not None:
        yield pa.RecordBatch.from_pylist([piece.row(part, number)], schema)


def _piece_schema(conv_type: pa.DataType) -> pa.Schema:
    way = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    longs = ["blank", "duplicate", "truncated", "illegal"]
    return pa.schema(
        [("conv_id", conv_type), ("part", pa.int32()), ("piece", pa.int64()), *((c, pa.int64()) for c in longs)]
        + [("first", pa.int32()), ("last", pa.int32()), ("turns", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("edits", pa.list_(way))]
    )


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the pieces of each conversation together."""
    waiting, schema = [], None
    for batch in batches:
        conv_type = batch.schema.field("conv_id").type
        longs = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        schema = pa.schema([("conv_id", conv_type), *((c, pa.int64()) for c in longs), ("audit", pa.string())])
        out = []
        for row in batch.to_pylist():
            if waiting and waiting[0]["conv_id"] != row["conv_id"]:
                out.append(_conversation(waiting))
                waiting = []
            waiting.append(row)
        yield pa.RecordBatch.from_pylist(out, schema)
    if waiting:
        yield pa.RecordBatch.from_pylist([_conversation(waiting)], schema)


def _conversation(pieces: list[dict]) -> dict:
    numbered = [p for p in pieces if p["turns"]]
    shared = sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
    gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - sum(p["turns"] for p in numbered) + shared if numbered else 0
    borders = sum((a["last"], b["first"]) not in _LEGAL for a, b in zip(pieces, pieces[1:]))
    cost, edits = join_pieces([tuple(way.values()) for way in p["edits"]] for p in pieces)
    totals = {c: sum(p[c] for p in pieces) for c in ("blank", "duplicate", "truncated", "illegal")}
    return {"conv_id": pieces[0]["conv_id"], "gaps": gaps, **totals, "illegal": totals["illegal"] + borders, "cost": cost, "audit": edits}


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits of its audit.

    ``audits`` is what :func:`audit` returns for the same ``turns``. Returns ``conv_id``, ``place``
    from 1, ``role`` and ``text``; inserted turns have an empty text. The turns of one
    conversation are in one partition and in order. They pass one at a time, so a long conversation
    needs no more memory than its audit.
    """
    rows = _keyed(turns).unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    order = ["conv_id", F.col("audit").isNull(), "turn", *_SAME_TURN]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (
        rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")
        .mapInArrow(_edited, f"conv_id {kind}, place long, role string, text string")
    )


class _Editor:
    """Applies the edits of one conversation's audit to its turns, as they come."""

    def __init__(self, conv_id, edits: str):
        self.conv_id, self.edits = conv_id, iter(edits)
        self.state, self.place = START, 0

    def turn(self, role: str | None = None, text: str = "") -> Iterator[dict]:
        """What stands in the place of a turn; without a role, what the rest of the audit inserts."""
        for edit in self.edits:
            if edit == DELETE:
                return
            spoken = _INITIALS[role[0]] if edit == KEEP else _next_speaker(self.state)
            self.state, self.place = spoken, self.place + 1
            name = role if edit == KEEP else {USER: "user", ASSISTANT: "assistant"}[spoken]
            yield {"conv_id": self.conv_id, "place": self.place, "role": name, "text": "" if edit == INSERT else text}
            if edit != INSERT:
                return


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    editor, schema = _Editor(None, ""), None
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        out = []
        for conv_id, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is None:
                out += editor.turn(role, text)
            else:
                out += editor.turn()
                editor = _Editor(conv_id, edits)
        yield pa.RecordBatch.from_pylist(out, schema)
    if schema:
        yield pa.RecordBatch.from_pylist(list(editor.turn()), schema)
