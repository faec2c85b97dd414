"""Building blocks shared by the analyses: current results, starts and laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.times import lap_time_ms

CAR = ("race_id", "driver_id")
LAP_KEY = ("race_id", "driver_id", "lap")


def current_results(results: DataFrame) -> DataFrame:
    """The valid classification: per result_id the rows with the greatest
    published_at, exact repeats once.

    Results rows equal in result_id and published_at are copies of one
    another, so this is the latest row of each result_id. The row-number
    filter is planned as a group limit before and after the shuffle on
    result_id, and only the columns a caller uses are read.
    """
    w = Window.partitionBy("result_id").orderBy(F.col("published_at").desc())
    return results.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def starts(current: DataFrame, races: DataFrame | None = None) -> DataFrame:
    """One row per distinct (race_id, driver_id) among current results.

    position is the smallest non-null position, order the smallest
    position_order, points the sum over the car's current rows. With
    ``races`` only races present there count, and year, series, round and
    race_date are attached.
    """
    s = current.groupBy(*CAR).agg(
        F.min("position").alias("position"),
        F.min("position_order").alias("position_order"),
        F.sum("points").alias("points"),
    )
    if races is None:
        return s
    return s.join(races.select("race_id", "year", "series", "round", "race_date"), "race_id")


def laps(lap_times: DataFrame) -> DataFrame:
    """One row per distinct (race_id, driver_id, lap) of the timing feed.

    Values come from the lap's earliest-received row; lap_ms is the
    milliseconds field, else the 'M:SS.mmm' text read as milliseconds. The
    first-row filter is planned as a group limit on each input partition
    before the shuffle, so a message repeated any number of times is cut to
    one row per partition before it moves.
    """
    w = Window.partitionBy(*LAP_KEY).orderBy("received_at")
    return (
        lap_times.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            *LAP_KEY,
            "position",
            F.coalesce(F.col("milliseconds"), lap_time_ms(F.col("lap_time"))).alias("lap_ms"),
            "recorded_at",
            "received_at",
        )
    )


def pit_laps(pit_stops: DataFrame) -> DataFrame:
    """Distinct (race_id, driver_id, lap) at which a car stopped."""
    return pit_stops.select(*LAP_KEY).where(F.col("lap").isNotNull()).distinct()
