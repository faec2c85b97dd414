"""Conversation repair against a search that keeps whole strings. All turns are made up for the tests."""

import random

import pytest

from paddock.llm import conversations as c

TURNS = "conv_id long, turn long, role string, text string, audit string, seen string"
NAMES = {"u": "user", "a": "assistant"}


def follow(state):
    return "a" if state == "u" else "u"


def slow_repair(rows):
    """(cost, audit, repaired turns) of rows of (turn, role, text) that are in order."""
    best, seen = {"": (0, "", ())}, set()

    def insert():
        for _ in range(2):
            for state, (cost, edits, out) in list(best.items()):
                to = follow(state)
                best[to] = min(best.get(to, (10**9,)), (cost + 5, edits + "I", (*out, (NAMES[to], ""))))

    insert()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\r\f\v")
        gone, cut = not stripped or (role, text) in seen, stripped[-1:] not in tuple(".!?")
        seen.add((role, text))
        before, best = best, {}
        for state, (cost, edits, out) in before.items():
            ways = [(state, (cost + 2, edits + "D", out))]
            if not gone:
                to = follow(state)
                ways.append((to, (cost + 1 + 5 * cut, edits + "R", (*out, (NAMES[to], text)))))
                if role[:1] == to or (role[:1] == "s" and not state):
                    ways.append((role[0], (cost + 5 * cut, edits + "K", (*out, (role, text)))))
            for to, way in ways:
                best[to] = min(best.get(to, (10**9,)), way)
        insert()
    return min(best[s] for s in ("", "a") if s in best)


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


@pytest.fixture(scope="module")
def found(spark):
    chance = random.Random(3)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Yes.", "No!", "cut off", "", " \t\n", "What?", "Why not? "]
    made = {}
    for conv_id in range(300):
        made[conv_id] = [
            (chance.choice([None, *range(9)]), chance.choice(roles), chance.choice(texts) + chance.choice(["", f" {n}.", f" {n}"])) for n in range(chance.randrange(1, 12))
        ]
    made[1000] = [(n, chance.choice(roles), f"{n}{chance.choice(['.', ''])}") for n in range(c.PIECE_TURNS + 3000)]  # more than one piece
    made[1001] = [(5, "user", "The same.")] * (c.PIECE_TURNS + 10)
    made[1002] = [(0, "user", "long " * 200_000 + "."), (1, "assistant", "Short.")]
    rows = [(conv_id, *r, None, "x") for conv_id, turns in made.items() for r in turns]
    chance.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Nobody's.", None, None)], TURNS).repartition(5)
    audits = c.audit(turns).checkpoint()
    texts = {}
    for r in c.repaired(turns, audits).collect():
        texts.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    return made, {r.conv_id: r for r in audits.collect()}, texts


def test_cheapest_repairs(found):
    made, audits, texts = found
    assert audits.keys() == made.keys()
    for conv_id, rows in made.items():
        cost, edits, repaired = slow_repair(in_order(rows))
        assert (audits[conv_id].cost, audits[conv_id].audit) == (cost, edits), conv_id
        assert [t[1:] for t in sorted(texts.get(conv_id, []))] == list(repaired), conv_id


def test_counts_of_faults(found):
    made, audits, _ = found
    for conv_id, rows in made.items():
        rows, got, seen, faults = in_order(rows), audits[conv_id], set(), []
        for _, role, text in rows:
            end = text.strip(" \t\n\r\f\v")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
            seen.add((role, text))
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")], conv_id
        initials = [role[:1] for _, role, _ in rows]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), conv_id
        turns = {t for t, _, _ in rows if t is not None}
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0), conv_id


def test_nulls_and_empty_tables(spark):
    rows = [(1, None, None, None, None, None), (1, 2, None, "Kept.", None, None), (1, 3, "assistant", "Kept too.", None, None)]
    (got,) = c.audit(spark.createDataFrame(rows, TURNS)).collect()
    assert (got.blank, got.illegal, got.cost, got.audit) == (1, 2, 3, "DRK")
    nothing = spark.createDataFrame([], TURNS)
    assert c.audit(nothing).collect() == [] and c.repaired(nothing, c.audit(nothing)).collect() == []


def test_order_of_trails():
    chance = random.Random(5)
    trails, nodes = c.Trails(), {"": 0}
    while len(nodes) < 300:
        start = chance.choice(list(nodes))
        more = "".join(chance.choices("DK", k=chance.randrange(1, 40)))
        nodes[start + more] = trails.add(nodes[start], more)
    for a, b in (chance.sample(list(nodes), 2) for _ in range(3000)):
        assert trails.before(nodes[a], nodes[b]) == (a < b)


def test_equal_hashes_are_checked(monkeypatch):
    monkeypatch.setattr(c.Trails, "_PRIME", 3)  # nearly all hashes collide
    test_order_of_trails()
