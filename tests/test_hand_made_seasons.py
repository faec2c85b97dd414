"""Season and streak analyses against answers worked out by hand, on made-up rows with revisions, ties and nulls."""

import datetime as dt

import pytest

from paddock.plans import careers, laps
from paddock.sources.schemas import LAP_TIMES, PIT_STOPS, RACES, RESULTS


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def _got(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def races(spark):
    # The ids don't follow the calendar, and race 13 is outside the championship.
    days = {12: (1, 1), 10: (2, 2), 11: (3, 3), 13: (4, None)}
    return _rows(spark, RACES, *[
        {"race_id": i, "year": 2024, "series": "A", "round": number, "race_date": dt.date(2024, month, 1)}
        for i, (month, number) in days.items()
    ])


@pytest.fixture(scope="module")
def results(spark):
    first, revised = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    given = [
        (1, 12, 1, 1, 10.0, first),
        (2, 12, 2, 2, 8.0, first),
        (3, 10, 1, 1, 10.0, first),
        (3, 10, 1, 4, 2.0, revised),  # driver 1 loses the win
        (4, 10, 2, 3, 4.0, first),
        (4, 10, 2, 3, 4.0, first),  # the same row again
        (5, 11, 1, 2, 8.0, first),
        (6, 11, 2, None, 8.0, first),
        (7, 13, 1, 1, 50.0, first),
    ]
    names = ("result_id", "race_id", "driver_id", "position", "points", "published_at")
    return _rows(spark, RESULTS, *[dict(zip(names, row)) for row in given])


def test_podium_streaks(results, races):
    # Driver 1: podium, fourth, podium, podium. Driver 2: podium, podium, no place.
    assert _got(careers.podium_streaks(results, races)) == [(1, 2, 11, 13), (2, 2, 12, 10)]


def test_stints(spark):
    driven = _rows(spark, LAP_TIMES, *[{"race_id": 1, "driver_id": d, "lap": lap} for d, n in ((1, 6), (2, 3)) for lap in range(1, n + 1) if (d, lap) != (1, 4)])
    # A stop on the last lap starts no stint, and neither does one of a car without laps.
    stops = _rows(spark, PIT_STOPS, *[{"race_id": 1, "driver_id": d, "stop": 1, "lap": lap} for d, lap in ((1, 2), (1, 2), (1, 6), (3, 1))])
    assert _got(laps.stint_lengths(driven, stops)) == [(1, 1, 1, 1, 2, 2), (1, 1, 2, 3, 6, 3), (1, 2, 1, 1, 3, 3)]
