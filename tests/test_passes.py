"""Overtaking: laws that hold for any race, and fields too large to compare in pairs."""

import contextlib
import io
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.plans.passes import on_track_passes
from paddock.sources.schemas import PIT_STOPS

LAPS = "race_id long, driver_id long, lap int, position int"


@pytest.fixture
def no_stops(spark):
    return spark.createDataFrame([], PIT_STOPS)


def test_hand_made_race(spark, no_stops):
    orders = {1: [1, 2, 3], 2: [2, 1, 3], 3: [3, 2, 1]}  # made up: order of the cars on each lap
    rows = [(7, car, lap, place) for lap, order in orders.items() for place, car in enumerate(order, 1)]
    rows += [(7, 4, 1, 4), (7, 4, 3, 0), (7, 5, 9, None), (8, 1, 1, 1)]  # a lap missing, no place, a race of one lap
    laps = spark.createDataFrame(rows, LAPS)
    got = {(r.race_id, r.driver_id): (r.passes_made, r.passes_suffered) for r in on_track_passes(laps, no_stops).collect()}
    assert got == {(7, 1): (0, 2), (7, 2): (1, 1), (7, 3): (2, 0), (7, 4): (0, 0), (7, 5): (0, 0), (8, 1): (0, 0)}
    stopped = spark.createDataFrame([(7, 1, 1, 2, "", "")], PIT_STOPS)  # neither lap 2 nor lap 3 counts for car 1 now
    got = {r.driver_id: (r.passes_made, r.passes_suffered) for r in on_track_passes(laps.where("race_id = 7"), stopped).collect()}
    assert got == {1: (0, 0), 2: (0, 1), 3: (1, 0), 4: (0, 0), 5: (0, 0)}


def test_large_field(spark, no_stops):
    n = 30_000  # 450 million pairs; the running order is turned round
    laps = spark.range(1, n + 1).select(
        F.lit(1).cast("long").alias("race_id"), F.col("id").alias("driver_id"), F.explode(F.array(F.lit(1), F.lit(2))).alias("lap"), F.col("id").cast("int").alias("position")
    ).withColumn("position", F.when(F.col("lap") == 2, n + 1 - F.col("position")).otherwise(F.col("position")).cast("int"))
    got = on_track_passes(laps, no_stops).toPandas().sort_values("driver_id")
    assert np.array_equal(got["passes_made"], np.arange(n)) and np.array_equal(got["passes_suffered"], np.arange(n)[::-1])


def test_passes_of_one_lap_are_shared_by_tasks(spark):
    draw = random.Random(5)
    places = {lap: [draw.choice([None, *range(1, 40)]) for _ in range(50)] for lap in (1, 2, 3)}  # made up, with shared and missing places
    rows = [(1, car, lap, place) for lap, order in places.items() for car, place in enumerate(order)]
    got = on_track_passes(spark.createDataFrame(rows, "race_id long, driver_id long, lap int, position int"), spark.createDataFrame([], PIT_STOPS))
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        got.explain()
    assert re.search(r"hashpartitioning\(race_id#\d+L?, lap#\d+, _split#\d+", text.getvalue())
    made, suffered = [0] * 50, [0] * 50
    for lap in (2, 3):
        known = [car for car in range(50) if places[lap - 1][car] is not None and places[lap][car] is not None]
        for a in known:
            for b in known:
                if places[lap - 1][a] > places[lap - 1][b] and places[lap][a] < places[lap][b]:
                    made[a], suffered[b] = made[a] + 1, suffered[b] + 1
    assert {r.driver_id: (r.passes_made, r.passes_suffered) for r in got.collect()} == dict(enumerate(zip(made, suffered)))
