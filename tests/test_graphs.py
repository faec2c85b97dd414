"""Teammate components and the dominance score against brute force."""

import contextlib
import datetime as dt
import io
import os
import random

import numpy as np
import pandas as pd

from paddock import jobs
from paddock.plans.graphs import dominance_rank


def _current(base):
    r = pd.read_parquet(os.path.join(base, "results.parquet")).drop_duplicates()
    latest = r.groupby("result_id").published_at.transform("max")
    return r[r.published_at == latest]


def test_components_match_union_find(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cur = _current(base)
    parent = {d: d for d in cur.driver_id.unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in cur.groupby(["race_id", "constructor_id"]):
        ids = list(g.driver_id.unique())
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {d: find(d) for d in parent}
    members = pd.Series(roots).groupby(lambda x: roots[x]).apply(lambda s: (min(s.index), len(s)))
    want = {d: members[roots[d]] for d in roots}
    got = {r.driver_id: (r.component_id, r.component_size) for r in jobs.teammate_components(spark, base).collect()}
    assert got == want


def test_dominance_matches_power_iteration(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cur = _current(base)
    races = pd.read_parquet(os.path.join(base, "races.parquet"))
    champ = set(races[races["round"].notna()].race_id)
    starts = cur[cur.race_id.isin(champ)].groupby(["race_id", "driver_id"]).position_order.min().reset_index()
    ids = sorted(starts.driver_id.unique())
    ix = {d: i for i, d in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for _, g in starts.groupby("race_id"):
        for a in g.itertuples():
            for b in g.itertuples():
                if a.position_order > b.position_order:
                    w[ix[a.driver_id], ix[b.driver_id]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.where(out[:, None] > 0, w / np.where(out > 0, out, 1)[:, None], 0.0)
        s_new = 0.15 / n + 0.85 * (flow.T @ s + s[out == 0].sum() / n)
        if np.abs(s_new - s).sum() < 1e-15:
            break
        s = s_new
    got = {r.driver_id: r.score for r in jobs.driver_dominance_rank(spark, base).collect()}
    assert set(got) == set(ids)
    assert all(abs(got[d] - s[ix[d]]) < 1e-9 for d in ids)


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_dominance_steps_broadcast_no_scores(spark, monkeypatch):
    published = dt.datetime(2020, 1, 1)
    draw = random.Random(3)
    rows = [(race * 10 + place, race, car, place, published) for race in range(12) for place, car in enumerate(draw.sample(range(15), 8))]
    results = spark.createDataFrame(rows, "result_id long, race_id long, driver_id long, position_order int, published_at timestamp_ntz")
    races = spark.createDataFrame([(race, 2020, "Cup", race + 1) for race in range(12)], "race_id long, year int, series string, round int")
    frame, plans = type(results), []
    checkpoint = frame.checkpoint

    def watched(self, *args, **kwargs):
        out = checkpoint(self, *args, **kwargs)
        plans.append(_plan(self))
        return out

    monkeypatch.setattr(frame, "checkpoint", watched)
    scores = dominance_rank(results, races).toPandas().score
    assert abs(scores.sum() - 1) < 1e-9
    steps = plans[2:]  # after the starts and the drivers
    assert len(steps) > 3 and not any("Broadcast" in plan for plan in steps)
