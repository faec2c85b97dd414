"""Pairwise ratings of drivers, restarted every season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.common import CAR, current_results
from paddock.plans.seasons import SEASON, championship_races
from paddock.session import use_checkpoint_dir

FIRST_RATING = 1500.0
MOST_GAIN = 32.0  # rating won by beating a whole field of far stronger drivers
SCALE = 400.0  # ten to one on for a driver who is this much better


def season_ratings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every driver's rating after each championship season they started in.

    All start a season at ``FIRST_RATING``. A race compares each pair of its starters: ahead scores 1,
    level 0.5, behind 0, against the score that their ratings before the race foretell. A
    rating moves by ``MOST_GAIN`` times the mean difference. A race with one starter changes nothing.

    Seasons don't affect each other, so step k rates the k-th race of all seasons at once, and there are
    as many steps as the longest season has races. Ratings are written after each step. The
    opponents' ratings of one race travel as an array, never as a row for each pair.
    """
    use_checkpoint_dir(results.sparkSession)
    calendar = championship_races(races).withColumn("_step", F.row_number().over(Window.partitionBy(*SEASON).orderBy("race_date", "race_id")))
    order = current_results(results).groupBy(*CAR).agg(F.min("position_order").alias("_order"))
    field = Window.partitionBy("race_id")
    level = F.count(F.lit(1)).over(Window.partitionBy("race_id", "_order")) - 1
    behind = F.count(F.lit(1)).over(field) - F.rank().over(field.orderBy("_order")) - level
    starts = order.withColumns({"_score": behind + level / 2, "_others": F.count(F.lit(1)).over(field) - 1})
    starts = starts.join(calendar.select("race_id", *SEASON, "_step"), "race_id")
    # One row for a driver's season: the results by step, and the rating so far.
    drivers = starts.groupBy(*SEASON, "driver_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_step", F.struct("_score", "_others")))).alias("_races"),
        F.count(F.lit(1)).alias("races"),
        F.lit(FIRST_RATING).alias("rating"),
    ).checkpoint()
    for step in range(1, (starts_in_longest_season(drivers) or 0) + 1):
        race = F.try_element_at("_races", F.lit(step))
        opponents = F.collect_list(F.when(race.isNotNull(), F.col("rating"))).over(Window.partitionBy(*SEASON))
        foretold = F.aggregate("_opponents", F.lit(-0.5), lambda total, r: total + 1 / (1 + F.pow(F.lit(10.0), (r - F.col("rating")) / SCALE)))
        change = F.when(race["_others"] > 0, MOST_GAIN / race["_others"] * (race["_score"] - foretold))
        drivers = (
            drivers.withColumn("_opponents", opponents)
            .withColumn("rating", F.col("rating") + F.coalesce(change, F.lit(0.0)))
            .drop("_opponents").checkpoint()
        )
    return drivers.select(*SEASON, "driver_id", "rating", "races")


def starts_in_longest_season(drivers: DataFrame) -> int | None:
    """The last step at which anyone started."""
    return drivers.agg(F.max(F.array_max(F.map_keys("_races")))).first()[0]
