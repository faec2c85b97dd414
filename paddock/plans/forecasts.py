"""Forecasts made before a race from what is known by then."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.common import CAR, current_results
from paddock.plans.seasons import championship_races
from paddock.session import use_checkpoint_dir

FIRST_FORECAST_YEAR = 2024
PODIUM_PLACES = 3
#: Days before a race whose results count as recent, and as the longer record.
RECENT_DAYS, RECORD_DAYS = 400, 4000
#: A record starts out as this many results with the usual share of podiums.
PRIOR_RESULTS = 4.0
FEATURES = ("log_grid", "log_qualifying", "driver_recent", "driver_record", "team_recent", "log_field")


def _log_odds(podiums: Column, results: Column, field: Column) -> Column:
    usual = F.least(F.lit(float(PODIUM_PLACES)) / field, F.lit(0.5))
    share = (podiums + usual * PRIOR_RESULTS) / (results + PRIOR_RESULTS)
    return F.log(share / (1 - share))


def entries(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row for each current result of a championship race, with ``FEATURES`` and ``podium``.

    Apart from ``podium`` a row holds only what was known before the start: grid place, qualifying
    place, number of entrants, and the podiums of driver and team in races on earlier dates.
    """
    day = F.unix_date("race_date")
    rows = current_results(results).select("result_id", *CAR, "constructor_id", "grid", "position")
    rows = rows.join(championship_races(races).select("race_id", "year", day.alias("_day")), "race_id")
    rows = rows.withColumn("podium", F.coalesce(F.col("position").between(1, PODIUM_PLACES), F.lit(False)))
    sessions = qualifying.groupBy(*CAR).agg(F.min("position").alias("_qualified"))
    rows = rows.join(sessions, list(CAR), "left").withColumn("_field", F.count(F.lit(1)).over(Window.partitionBy("race_id")))

    won, last_row = F.col("podium").cast("int"), F.col("_field") + 1
    grid = F.when(F.col("grid") > 0, F.col("grid")).otherwise(last_row)  # grid 0 starts from the pit lane

    def record(who: str, days: int) -> Column:
        earlier = Window.partitionBy(who).orderBy("_day").rangeBetween(-days, -1)
        return _log_odds(F.coalesce(F.sum(won).over(earlier), F.lit(0)), F.count(F.lit(1)).over(earlier), F.col("_field"))

    return rows.select(
        "result_id", *CAR, "year", "podium",
        F.log(grid.cast("double")).alias("log_grid"),
        F.log(F.coalesce("_qualified", grid).cast("double")).alias("log_qualifying"),
        record("driver_id", RECENT_DAYS).alias("driver_recent"),
        record("driver_id", RECORD_DAYS).alias("driver_record"),
        record("constructor_id", RECENT_DAYS).alias("team_recent"),
        F.log(F.col("_field").cast("double")).alias("log_field"),
    )


def podium_forecast(results: DataFrame, races: DataFrame, qualifying: DataFrame, first_year: int = FIRST_FORECAST_YEAR) -> DataFrame:
    """The chance of a podium for each championship entry from ``first_year`` on, and whether it came.

    A logistic regression learns from the seasons before ``first_year``. If those have no podium, or nothing else,
    every chance is their share of podiums (0 without results).
    """
    use_checkpoint_dir(results.sparkSession)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(entries(results, races, qualifying)).checkpoint()
    past, coming = rows.where(F.col("year") < first_year), rows.where(F.col("year") >= first_year)
    seen, podiums = past.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("podium").cast("int")), F.lit(0))).first()
    if 0 < podiums < seen:
        model = LogisticRegression(labelCol="label", regParam=1e-4).fit(past.withColumn("label", F.col("podium").cast("double")))
        chance = vector_to_array("probability")[1]
        coming = model.transform(coming)
    else:
        chance = F.lit(podiums / max(seen, 1))
    return coming.select("result_id", *CAR, chance.alias("chance"), "podium")
