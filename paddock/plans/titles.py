"""Chances of winning a season's title, race by race."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.seasons import SEASON, _championship_results

#: Imagined ends of a season. The standard error of a chance is at most half the inverse root of this: 0.0025.
DRAWS = 40_000


def title_chances(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's points and chance of the title after every championship race of a season.

    Every race still to come is imagined as a repeat of one run so far, each equally likely: all drivers take the
    points and wins they had there. The title goes to most points, then most wins, then the lowest id.
    Draws depend on the season's races alone, so reruns agree. One season is worked out at a time;
    its size is that of a championship, however many there are.
    """
    calendar = races.where(F.col("round").isNotNull()).withColumn("_step", F.row_number().over(Window.partitionBy(*SEASON).orderBy("race_date", "race_id")))
    scored = _championship_results(results, races).groupBy(*SEASON, "race_id", "driver_id").agg(
        F.sum("points").alias("points"), F.count(F.when(F.col("position") == 1, 1)).alias("wins")
    )
    # Races without results count as races to come and as repeats in which nobody scores.
    rows = calendar.select(*SEASON, "race_id", "_step").join(scored, [*SEASON, "race_id"], "left")
    return rows.groupBy(*SEASON).applyInPandas(_season, "race_id long, driver_id long, points double, chance double")


def _season(rows: pd.DataFrame) -> pd.DataFrame:
    races = rows.drop_duplicates("_step").sort_values("_step")["race_id"].to_numpy()
    scored = rows.dropna(subset=["driver_id"])
    drivers = np.sort(scored["driver_id"].astype(np.int64).unique())
    points, wins = np.zeros((len(races), len(drivers))), np.zeros((len(races), len(drivers)))
    first = np.full(len(drivers), len(races))
    at = scored["_step"].to_numpy() - 1, np.searchsorted(drivers, scored["driver_id"].astype(np.int64))
    points[at], wins[at] = scored["points"], scored["wins"]
    np.minimum.at(first, at[1], at[0])
    chance = np.random.default_rng(int(races[0]) & (2**63 - 1))
    out = []
    for done in range(1, len(races) + 1):
        here = np.flatnonzero(first < done)
        if not len(here):
            continue
        left = len(races) - done
        repeats = chance.multinomial(left, np.full(done, 1 / done), DRAWS) if left else np.zeros((1, done))
        won = _champions((repeats + 1) @ points[:done, here], (repeats + 1) @ wins[:done, here])
        out.append(pd.DataFrame({
            "race_id": races[done - 1], "driver_id": drivers[here], "points": points[:done, here].sum(axis=0),
            "chance": np.bincount(won, minlength=len(here)) / len(won),
        }))
    return pd.concat(out) if out else pd.DataFrame({c: [] for c in ("race_id", "driver_id", "points", "chance")})


def _champions(points: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """The best driver of each row; drivers are in order of their ids."""
    level = points >= points.max(axis=1, keepdims=True) - 1e-9
    return np.argmax(np.where(level, wins, -1), axis=1)
