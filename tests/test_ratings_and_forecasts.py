"""Season ratings against a plain loop, and forecasts that can't see the future."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans.forecasts import podium_forecast
from paddock.plans.ratings import season_ratings
from paddock.sources.schemas import QUALIFYING, RACES, RESULTS
from paddock.sources.tables import read_tables


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ratings_match_a_plain_loop(spark, dataset):
    base = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    tables = read_tables(spark, base, "results", "races")
    latest, orders = {}, defaultdict(dict)
    for r in tables["results"].collect():
        if r.result_id not in latest or latest[r.result_id].published_at < r.published_at:
            latest[r.result_id] = r
    for r in latest.values():
        field = orders[r.race_id]
        field[r.driver_id] = min(r.position_order, field.get(r.driver_id, r.position_order))
    want, starts = defaultdict(lambda: 1500.0), defaultdict(int)
    for race in sorted((r for r in tables["races"].collect() if r["round"] is not None), key=lambda r: (r.race_date, r.race_id)):
        field = orders[race.race_id]
        before = {d: want[race.series, race.year, d] for d in field}
        for d in field:
            starts[race.series, race.year, d] += 1
            for other in field.keys() - {d}:
                score = (field[d] < field[other]) + 0.5 * (field[d] == field[other])
                want[race.series, race.year, d] += 32 / (len(field) - 1) * (score - 1 / (1 + 10 ** ((before[other] - before[d]) / 400)))
    got = {(r.series, r.year, r.driver_id): r for r in jobs.driver_elo_rating_by_series(spark, base).collect()}
    assert got.keys() == starts.keys()
    assert all(got[k].races == n and abs(got[k].rating - want[k]) < 1e-6 for k, n in starts.items())


def test_ratings_without_races(spark):
    assert season_ratings(spark.createDataFrame([], RESULTS), spark.createDataFrame([], RACES)).collect() == []


@pytest.fixture(scope="module")
def archive(spark):
    tables = read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "results", "races", "qualifying")
    return [tables[t].cache() for t in ("results", "races", "qualifying")]


def test_forecast_beats_the_usual_share(spark, archive):
    results, races, qualifying = archive
    got = podium_forecast(results, races, qualifying).toPandas()
    assert len(got) >= 200 and got["chance"].between(0, 1).all() and got["result_id"].is_unique
    learned = results.join(races.where("year < 2024 AND round IS NOT NULL"), "race_id").agg(F.avg(F.coalesce(F.col("position") <= 3, F.lit(False)).cast("int"))).first()[0]
    podium = got["podium"].to_numpy(dtype=float)
    assert np.mean((got["chance"] - podium) ** 2) <= 0.95 * np.mean((learned - podium) ** 2)


def test_later_races_change_no_earlier_forecast(spark, archive):
    results, races, qualifying = archive
    day = "2025-01-01"
    later = races.where(F.col("race_date") >= day).select("race_id", F.lit(True).alias("_later"))
    turned = results.join(later, "race_id", "left").withColumn("position", F.when(F.col("_later"), 25 - F.col("position")).otherwise(F.col("position")))
    early = races.where((F.col("race_date") < day)).select("race_id")
    runs = [{r.result_id: r.chance for r in podium_forecast(res, races, qualifying).join(early, "race_id").collect()} for res in (results, turned.drop("_later"))]
    assert runs[0] and runs[0].keys() == runs[1].keys()
    assert max(abs(runs[0][k] - runs[1][k]) for k in runs[0]) < 1e-9


def test_forecast_without_past_seasons(spark, archive):
    results, races, qualifying = archive
    coming = races.where("year >= 2024")
    assert {r.chance for r in podium_forecast(results, coming, qualifying).collect()} == {0.0}
    nothing = [spark.createDataFrame([], schema) for schema in (RESULTS, RACES, QUALIFYING)]
    assert podium_forecast(*nothing).collect() == []
