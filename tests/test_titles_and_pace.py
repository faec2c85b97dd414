"""Title chances against every possible end of a season, and pace against a dense ridge regression."""

import datetime as dt
import itertools
import json
import os
from collections import defaultdict

import numpy as np
import pytest

from paddock import jobs
from paddock.plans.titles import title_chances
from paddock.sources.schemas import RACES, RESULTS
from paddock.sources.tables import read_tables


def _season(spark, year, races, offset=0):
    """A made-up season: for each race the points by driver; 25 points are a win."""
    calendar = [(offset + k, year, k, "Cup", 1, f"Race {k}", dt.date(year, 1, k), None) for k in range(1, len(races) + 1)]
    names = RESULTS.fieldNames()
    rows = []
    for k, points in enumerate(races, 1):
        for driver, scored in points.items():
            row = dict(result_id=len(rows), race_id=offset + k, driver_id=driver, points=float(scored), position=1 if scored == 25 else 2, published_at=dt.datetime(year, 1, k))
            rows.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(rows, RESULTS), spark.createDataFrame(calendar, RACES)


def test_chances_match_every_possible_end(spark):
    races = [{1: 25, 2: 18, 3: 15}, {1: 10, 2: 18, 3: 25}, {2: 25, 3: 18}, {1: 25, 2: 15, 3: 18, 4: 10}, {3: 12, 4: 25}]
    got = defaultdict(dict)
    for r in title_chances(*_season(spark, 2020, races)).collect():
        got[r.race_id][r.driver_id] = (r.points, r.chance)
    for done in range(1, len(races) + 1):
        run, seen = races[:done], sorted(set().union(*races[:done]))
        titles, ends = defaultdict(int), list(itertools.product(run, repeat=len(races) - done))
        for end in ends:
            season = [*run, *end]
            titles[max(seen, key=lambda d: (sum(r.get(d, 0) for r in season), sum(r.get(d) == 25 for r in season), -d))] += 1
        assert got[done].keys() == set(seen)
        for d in seen:
            assert got[done][d][0] == sum(r.get(d, 0) for r in run) and abs(got[done][d][1] - titles[d] / len(ends)) < 0.015


def test_title_laws(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    runs = [sorted(map(tuple, jobs.title_chances(spark, base).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    total = defaultdict(float)
    for race, _, _, chance in runs[0]:
        total[race] += chance
    assert total and all(abs(t - 1) < 1e-9 for t in total.values())


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_pace_matches_a_dense_regression(spark, dataset):
    base = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    years = {r.race_id: r.year for r in read_tables(spark, base, "races")["races"].collect()}

    def ms(text):
        minutes, _, rest = (text or "").strip().partition(":")
        return int(minutes) * 60000 + int(rest.replace(".", "")) if rest else None

    rows, by_race = [], defaultdict(list)
    for r in read_tables(spark, base, "qualifying")["qualifying"].collect():
        times = [t for t in map(ms, (r.q1, r.q2, r.q3)) if t is not None]
        if times and r.race_id in years:
            rows.append((r.race_id, r.driver_id, (r.constructor_id, years[r.race_id]), min(times)))
            by_race[r.race_id].append(min(times))
    drivers, cars = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    seen = np.zeros((len(rows), 1 + len(drivers) + len(cars)))
    for i, (_, driver, car, _) in enumerate(rows):
        seen[i, [0, 1 + drivers.index(driver), 1 + len(drivers) + cars.index(car)]] = 1
    pace = np.array([best / np.mean(by_race[race]) for race, _, _, best in rows])
    penalty = np.eye(seen.shape[1])
    penalty[0, 0] = 0
    found = np.linalg.solve(seen.T @ seen + penalty, seen.T @ pace)
    got = jobs.driver_and_car_pace(spark, base).collect()
    assert {(r.driver_id, (r.constructor_id, r.year)) for r in got} == {(r[1], r[2]) for r in rows} and sum(r.sessions for r in got) == len(rows)
    for r in got:
        assert abs(r.driver_factor - 1 - found[1 + drivers.index(r.driver_id)]) < 1e-9
        assert abs(r.car_factor - 1 - found[1 + len(drivers) + cars.index((r.constructor_id, r.year))]) < 1e-9


def test_fact_sheets_are_one_document_per_race(spark, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sheets = jobs.race_fact_sheets(spark, base, f"{scratch}/sheets")
    lines = [json.loads(line) for name in os.listdir(f"{scratch}/sheets") if name.endswith(".json") for line in open(f"{scratch}/sheets/{name}", encoding="utf-8")]
    assert len(lines) == sheets.count() == len({sheet["race_id"] for sheet in lines})
    assert all(sheet.keys() == set(sheets.columns) for sheet in lines)
