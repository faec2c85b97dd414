"""The report analyses on the hand-made archive, default and literal modes."""

import pytest

from paddock.plans import report
from tests import golden


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_avg_pit_stop(t):
    got = _rows(report.avg_pit_stop(t["pit_stops"]), "driver_id", "race_id", "avg_duration")
    assert got == [(1, 10, 21.0), (1, 20, 24.0), (2, 10, 43.0), (2, 20, None), (3, 10, 25.0)]
    lit = _rows(report.avg_pit_stop(t["pit_stops"], literal=True), "driver_id", "race_id", "avg_duration")
    assert (2, 10, 23.5) in lit and len(lit) == 5


def test_pit_stop_by_finish_order(t):
    rows = report.pit_stop_by_finish(t["results"], t["pit_stops"]).collect()
    assert [r.position_order for r in rows] == [1, 2, 10, 2, 3]
    lit = report.pit_stop_by_finish(t["results"], t["pit_stops"], literal=True).collect()
    assert [r.position_order for r in lit] == [1, 1, 10, 2, 2, 2, 2, 3, 3]


def test_with_driver_codes(t):
    default = report.with_driver_codes(report.pit_stop_by_finish(t["results"], t["pit_stops"]), t["drivers"]).collect()
    assert len(default) == 5 and sum(r.code is None or r.code == "\\N" for r in default) == 3
    lit = report.with_driver_codes(report.pit_stop_by_finish(t["results"], t["pit_stops"], literal=True), t["drivers"]).collect()
    assert len(lit) == 9 and sum(r.code is None or r.code == "\\N" for r in lit) == 5


def test_age_extremes(t):
    cols = ("race_id", "oldest_age", "oldest_driver_id", "youngest_age", "youngest_driver_id")
    assert _rows(report.age_extremes(t["results"], t["drivers"], t["races"]), *cols) == [(10, 39, 1, 28, 2), (20, 40, 1, 20, 5)]
    lit = _rows(report.age_extremes(t["results"], t["drivers"], t["races"], literal=True), *cols)
    assert lit == [
        (10, 41, 1, 31, 2), (10, 41, 1, 31, 3), (10, 41, 4, 31, 2), (10, 41, 4, 31, 3),
        (20, 41, 1, 22, 5), (20, 41, 4, 22, 5),
    ]


def test_win_extremes(t):
    cols = ("race_id", "most_driver_id", "most_wins", "fewest_driver_id", "fewest_wins")
    assert _rows(report.win_extremes(t["driver_standings"], t["drivers"]), *cols) == [(10, 1, 10, 3, 0), (20, 1, 10, 2, 9)]
    assert _rows(report.win_extremes(t["driver_standings"], t["drivers"], literal=True), *cols) == [
        (10, 2, 9, 3, 0), (20, 2, 9, 1, 10)
    ]


def test_age_range(t):
    cols = ("race_id", "max_age", "min_age", "age_range")
    assert _rows(report.age_range_by_race(t["results"], t["drivers"], t["races"]), *cols) == [(10, 39, 28, 11), (20, 40, 20, 20)]
    lit = report.age_range_by_race(t["results"], t["drivers"], t["races"], t["pit_stops"], literal=True)
    assert _rows(lit, *cols) == [(10, 41, 31, 10), (20, 41, 31, 10)]


def test_pit_stop_rank(t):
    got = _rows(report.pit_stop_rank(report.pit_stop_by_finish(t["results"], t["pit_stops"])), "race_id", "driver_id", "pit_rank")
    assert got == [(10, 1, 1), (10, 2, 3), (10, 3, 2), (20, 1, 1), (20, 2, None)]


def test_fill_driver_codes(t):
    got = _rows(report.fill_driver_codes(t["drivers"]), "driver_id", "code_filled")
    assert got == [(1, "ARD"), (2, "VÄY"), (3, "DEL"), (4, "DUN"), (5, "EKE")]


def test_win_loss_record(t):
    got = _rows(report.win_loss_record(t["results"], t["races"]), "race_id", "driver_id", "wins", "losses")
    assert got == [(10, 1, 1, 0), (10, 2, 0, 1), (10, 3, 0, 1), (20, 1, 1, 1), (20, 2, 0, 2), (20, 5, 1, 0)]
    for r in report.win_loss_record(t["results"], t["races"]).collect():
        assert r.wins + r.losses >= 1


def test_age_trend(t):
    got = report.age_trend_by_year(t["results"], t["drivers"], t["races"]).orderBy("year").collect()
    assert [(r.year, r.entries) for r in got] == [(2019, 3), (2020, 3)]
    assert round(got[0].avg_age, 4) == 32.3276 and got[0].change is None
    assert round(got[1].avg_age, 4) == 30.2870 and round(got[1].change, 4) == -2.0406


def test_revised_result_replaces_provisional(spark, t):
    from pyspark.sql import functions as F

    from paddock.plans.common import current_results

    # Result 1 is published again later with another finishing order.
    later = t["results"].where("result_id = 1").withColumn("position_order", F.lit(7)).withColumn(
        "published_at", F.col("published_at") + F.expr("INTERVAL 1 HOUR")
    )
    revised = t["results"].unionByName(later).unionByName(t["results"].where("result_id = 2"))
    cur = current_results(revised)
    assert cur.count() == 6
    assert cur.where("result_id = 1").first().position_order == 7
