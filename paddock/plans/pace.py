"""Is it the driver or the car? Qualifying pace split between the two."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.times import lap_time_ms

CAR = ("constructor_id", "year")
PENALTY = 1.0  # added to the squared error for each squared factor, so that few sessions say little


def driver_and_car_pace(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """What follows each driver, and what belongs to the season's car, of their qualifying pace.

    Pace is a session's best time over the mean best time of its race; below 1 is faster. It is
    explained as a level plus one value for the driver and one for the car (team and year), by ridge regression.

    Given the cars' values, each driver's follows from their own sessions. Putting that in leaves one equation
    for each car of a season, some thousands at most, which Spark sums up from the sessions and one machine
    solves exactly. The number of drivers and sessions isn't bounded.
    """
    best = F.array_min(F.array(*[lap_time_ms(F.col(q)) for q in ("q1", "q2", "q3")]))
    timed = qualifying.select("race_id", "driver_id", "constructor_id", best.alias("_best")).where(F.col("_best").isNotNull())
    timed = timed.join(races.select("race_id", "year"), "race_id")
    mean = timed.groupBy("race_id").agg(F.avg("_best").alias("_mean"))
    # Only sums per driver and car matter; the deviation from 1 keeps them precise.
    cells = timed.join(mean, "race_id").groupBy("driver_id", *CAR).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(F.col("_best") / F.col("_mean") - 1).alias("_pace")
    )
    drivers = cells.groupBy("driver_id").agg(F.sum("sessions").alias("_n"), F.sum("_pace").alias("_p"))
    cells = cells.join(drivers, "driver_id")
    level, cars = _solve(cells)
    if not cars:
        return cells.select("driver_id", *CAR, F.lit(None).cast("double").alias("driver_factor"), F.lit(None).cast("double").alias("car_factor"), "sessions")
    known = qualifying.sparkSession.createDataFrame([(*car, value) for car, value in cars.items()], "constructor_id long, year int, _car double")
    cells = cells.join(known, list(CAR))
    rest = cells.groupBy("driver_id").agg(((F.first("_p") - level * F.first("_n") - F.sum(F.col("sessions") * F.col("_car"))) / (F.first("_n") + PENALTY)).alias("_driver"))
    return cells.join(rest, "driver_id").select("driver_id", *CAR, (1 + F.col("_driver")).alias("driver_factor"), (1 + F.col("_car")).alias("car_factor"), "sessions")


def _solve(cells: DataFrame) -> tuple[float, dict[tuple[int, int], float]]:
    """The level of all paces, and the value of each car."""
    share = F.col("sessions") / (F.col("_n") + PENALTY)
    sums = cells.groupBy(*CAR).agg(
        F.sum("sessions").alias("n"), F.sum("_pace").alias("pace"), F.sum(share).alias("share"), F.sum(share * F.col("_p")).alias("shared")
    ).collect()
    if not sums:
        return 0.0, {}
    place = {(r.constructor_id, r.year): i for i, r in enumerate(sums, 1)}
    one, other = (cells.select("driver_id", *[F.col(c).alias(f"{c}_{side}") for c in (*CAR, "sessions")], "_n") for side in "ab")
    pairs = one.join(other.drop("_n"), "driver_id").groupBy(*[f"{c}_{side}" for side in "ab" for c in CAR]).agg(
        F.sum(F.col("sessions_a") * F.col("sessions_b") / (F.col("_n") + PENALTY)).alias("w")
    )
    left, right = np.zeros((len(place) + 1, len(place) + 1)), np.zeros(len(place) + 1)
    for car_a, year_a, car_b, year_b, weight in pairs.collect():
        left[place[car_a, year_a], place[car_b, year_b]] -= weight
    for i, r in enumerate(sums, 1):
        left[i, i] += r.n + PENALTY
        left[0, i] = left[i, 0] = PENALTY * r.share
        right[i] = r.pace - r.shared
    # The level has no penalty: its equation sums up what the drivers' values leave.
    left[0, 0] = PENALTY * sum(r.share for r in sums)
    right[0] = sum(r.pace - r.shared for r in sums)
    level, *values = np.linalg.solve(left, right).tolist()
    return level, dict(zip(place, values))
