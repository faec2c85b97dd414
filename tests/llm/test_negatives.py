"""Hard negatives against a full comparison. All vectors are made up for the tests."""

import numpy as np
import pytest

from paddock.llm.negatives import hard_negatives

VECTORS = "vec_id long, label int, vector array<long>, rank string, windows string"


def slow_negatives(rows, anchors, k=5):
    out = []
    for a in anchors:
        scored = sorted((-int(np.dot(a[2], r[2])), r[0], r[1]) for r in rows if r[0] != a[0] and len(r[2]) == len(a[2]))
        for score, positive, _ in [r for r in scored if r[2] == a[1]][:k]:
            fits = [r for r in scored if r[2] != a[1] and 80 * score >= 100 * r[0] >= 100 * score]
            out += [(a[0], positive, rank, other, -score, -s) for rank, (s, other, _) in enumerate(fits[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    chance = np.random.default_rng(4)
    centres = chance.normal(0, 60, (4, 20))
    made = [(i, int(chance.integers(0, 3)), chance.normal(centres[i % 4], 20).astype(int).tolist()) for i in range(1500)]
    made += [(i, 9, chance.integers(-9, 9, 3).tolist()) for i in range(2000, 2020)]  # another length
    made += [(i, i % 2, [5] * 20) for i in range(3000, 3020)]  # ties
    made += [(4000, 77, [1] * 20), (4001, 1, [0] * 20), (4002, 78, [-5] * 20), (4003, 78, [5] * 20)]  # alone with its label; nothing; opposites
    return made


@pytest.mark.parametrize("block", [7, 2048])
def test_matches_a_full_comparison(spark, rows, block):
    anchors = [r for r in rows if r[0] % 40 == 0 or r[0] >= 3000]
    odd = [(None, 1, [1] * 20), (5000, None, [1] * 20), (5001, 1, None), (5002, 1, [])]
    vectors, asked = (spark.createDataFrame([(*r, "x", None) for r in part + odd], VECTORS).repartition(3) for part in (rows, anchors))
    got = hard_negatives(vectors, asked, block_anchors=block)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == slow_negatives(rows, anchors)


def test_plan_does_not_grow_with_the_blocks(spark, rows):
    vectors = spark.createDataFrame([(*r, "x", None) for r in rows], VECTORS)
    plans = [hard_negatives(vectors, vectors.where(f"vec_id < {n}"), block_anchors=10)._jdf.queryExecution().optimizedPlan().toString() for n in (20, 100)]
    assert plans[0].count("\n") == plans[1].count("\n")


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 0, [9, 1]), (1, 0, [9, 1]), (2, 0, [9, 0]), (2, 0, [9, 0]), (3, 1, [8, 0]), (3, 1, [8, 0])]
    vectors = spark.createDataFrame([(*r, None, None) for r in rows], VECTORS)
    got = hard_negatives(vectors, vectors.where("vec_id = 1")).collect()
    assert sorted((r.positive_id, r["rank"], r.negative_id) for r in got) == [(2, 1, 3), (2, 1, 3), (2, 2, 3), (2, 2, 3)]
    nothing = vectors.where("vec_id < 0")
    assert hard_negatives(nothing, nothing).collect() == [] and hard_negatives(vectors, nothing).collect() == []
