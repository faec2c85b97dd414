"""Driver careers and team statistics built from the current classification."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.ages import REPORT_AS_OF, age_days, age_years, calendar_years
from paddock.functions.names import filled_code, name_key
from paddock.operators.core import preview_top_n
from paddock.plans.common import current_results, starts

_BY_DAY = ("race_date", "race_id")


def podium_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's longest run of consecutive starts finishing in the top three.

    Gaps and islands: within a driver's starts in race order, a run of
    podiums shares the difference between its overall start number and its
    number among podiums. The earliest run wins a tie on length.
    """
    s = starts(current_results(results), races)
    by_driver = Window.partitionBy("driver_id").orderBy(*_BY_DAY)
    numbered = s.withColumn("_n", F.row_number().over(by_driver))
    podiums = numbered.where(F.col("position").between(1, 3))
    podiums = podiums.withColumn("_island", F.col("_n") - F.row_number().over(by_driver))
    runs = podiums.groupBy("driver_id", "_island").agg(
        F.count(F.lit(1)).alias("_len"),
        F.min(F.struct(*_BY_DAY)).alias("_first"),
        F.max(F.struct(*_BY_DAY)).alias("_last"),
    )
    best = runs.groupBy("driver_id").agg(
        F.min(F.struct((-F.col("_len")).alias("_k"), F.col("_first").alias("_f"), "_len", "_last")).alias("_b")
    )
    return best.select(
        "driver_id",
        F.col("_b._len").cast("bigint").alias("longest_streak"),
        F.col("_b._f.race_id").alias("streak_first_race_id"),
        F.col("_b._last.race_id").alias("streak_last_race_id"),
    )


def rolling_form(results: DataFrame, races: DataFrame, window: int = 5) -> DataFrame:
    """Mean finishing order over each driver's previous ``window`` starts."""
    s = starts(current_results(results), races)
    prev = Window.partitionBy("driver_id").orderBy(*_BY_DAY).rowsBetween(-window, -1)
    return s.select(
        "race_id",
        "driver_id",
        F.count(F.lit(1)).over(prev).cast("int").alias("prev_starts"),
        F.avg("position_order").over(prev).alias("form"),
    )


def retirement_rate(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of each constructor's entries per season without a classified position."""
    cur = current_results(results).join(races.select("race_id", "year"), "race_id")
    agg = cur.groupBy("year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("position").isNull(), 1)).alias("retirements"),
    )
    return agg.withColumn("rate", F.col("retirements") / F.col("entries"))


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Career totals of every known driver with at least one start."""
    s = starts(current_results(results), races).join(drivers.select("driver_id"), "driver_id", "left_semi")
    return s.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
        F.sum("points").alias("points"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("position").alias("best_position"),
    )


DECADES = (1980, 1990, 2000, 2010, 2020)


def nationality_by_decade(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Distinct drivers of each nationality starting a race in each decade."""
    started = (
        current_results(results)
        .select("race_id", "driver_id")
        .join(races.select("race_id", (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")), "race_id")
        .join(drivers.select("driver_id", F.coalesce("nationality", F.lit("unknown")).alias("nationality")), "driver_id")
        .select("nationality", "decade", "driver_id")
        .distinct()
    )
    return started.groupBy("nationality").agg(
        *[F.count(F.when(F.col("decade") == d, 1)).alias(f"d{d}") for d in DECADES]
    )


def age_at_first_win(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each known winner's first win and their age on that day."""
    wins = starts(current_results(results), races).where(F.col("position") == 1)
    first = wins.groupBy("driver_id").agg(F.min(F.struct(*_BY_DAY)).alias("_w"))
    return first.join(drivers.select("driver_id", "dob"), "driver_id").select(
        "driver_id",
        F.col("_w.race_id").alias("race_id"),
        F.col("_w.race_date").alias("race_date"),
        F.datediff("_w.race_date", "dob").alias("age_days"),
        calendar_years(F.col("dob"), F.col("_w.race_date")).alias("age_years"),
    )


def youngest_winners(first_wins: DataFrame, drivers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` youngest winners by age in days at their first win."""
    known = first_wins.where(F.col("age_days").isNotNull())
    top = preview_top_n(known, ["age_days", "driver_id"], k)
    return top.join(drivers.select("driver_id", "forename", "surname"), "driver_id").select(
        F.col("rank").cast("int"), "driver_id", "forename", "surname", "race_id", "age_days"
    )


def grid_to_finish_gain(results: DataFrame, races: DataFrame) -> DataFrame:
    """Average places gained from grid to finish per driver and season."""
    counted = (
        current_results(results)
        .where((F.col("grid") > 0) & F.col("position").isNotNull())
        .join(races.select("race_id", "year"), "race_id")
        .withColumn("_gain", F.col("grid") - F.col("position"))
    )
    agg = counted.groupBy("year", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"), F.sum("_gain").cast("bigint").alias("total_gain")
    )
    return agg.withColumn("avg_gain", F.col("total_gain") / F.col("starts"))


def driver_points_share(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's share of their team's points per season."""
    pts = (
        current_results(results)
        .join(races.select("race_id", "year"), "race_id")
        .groupBy("year", "constructor_id", "driver_id")
        .agg(F.sum("points").alias("points"))
    )
    team = Window.partitionBy("year", "constructor_id")
    pts = pts.withColumn("team_points", F.sum("points").over(team))
    return pts.withColumn(
        "share", F.when(F.col("team_points") != 0, F.col("points") / F.col("team_points"))
    )


def season_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per year: races held, drivers and teams taking part, distinct winners."""
    held = races.groupBy("year").agg(F.count(F.lit(1)).alias("races"))
    cur = current_results(results).join(races.select("race_id", "year"), "race_id")
    taking_part = cur.groupBy("year").agg(
        F.countDistinct("driver_id").alias("drivers"),
        F.countDistinct("constructor_id").alias("teams"),
        F.countDistinct(F.when(F.col("position") == 1, F.col("driver_id"))).alias("winners"),
    )
    out = held.join(taking_part, "year", "left")
    return out.select(
        "year", "races", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("drivers", "teams", "winners")]
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """How often each driver finished ahead of each teammate, per team and season.

    A car is (race, constructor, driver) with its best position_order; pairs
    are formed only inside one team's cars of one race, so the join fans out
    by the number of cars a team enters, not by the field size.
    """
    cars = current_results(results).groupBy("race_id", "constructor_id", "driver_id").agg(
        F.min("position_order").alias("_o")
    )
    a = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_a"), F.col("_o").alias("_oa"))
    b = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"), F.col("_o").alias("_ob"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    pairs = pairs.join(races.select("race_id", "year"), "race_id")
    return pairs.groupBy("year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(F.col("_oa") < F.col("_ob"), 1)).alias("a_ahead"),
        F.count(F.when(F.col("_ob") < F.col("_oa"), 1)).alias("b_ahead"),
    )


def driver_code_collisions(drivers: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Filled driver codes shared by two or more drivers racing in the same year."""
    racing = (
        current_results(results)
        .select("race_id", "driver_id")
        .join(races.select("race_id", "year"), "race_id")
        .select("year", "driver_id")
        .distinct()
    )
    coded = racing.join(
        drivers.select("driver_id", filled_code(F.col("code"), F.col("surname")).alias("code")), "driver_id"
    )
    shared = coded.groupBy("year", "code").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("driver_id")).alias("driver_ids")
    )
    return shared.where(F.col("_n") >= 2).select("year", "code", "driver_ids")


def driver_age_bases(drivers: DataFrame, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Every driver's age at ``as_of`` in days and in years on three bases."""
    return drivers.select(
        "driver_id",
        "dob",
        age_days("dob", as_of).alias("age_days"),
        age_years("dob", as_of, 365).alias("age_365"),
        age_years("dob", as_of, 365.25).alias("age_365_25"),
        age_years("dob", as_of, "calendar").alias("age_calendar"),
    )


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers with a result in each year.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps each
    estimate well inside 5% of the exact count.
    """
    rows = results.select("race_id", "driver_id").join(races.select("race_id", "year"), "race_id")
    return rows.groupBy("year").agg(F.approx_count_distinct("driver_id", rsd).alias("drivers_est"))


def persons(drivers: DataFrame) -> DataFrame:
    """``person_id`` of each driver, the lowest id of the same person, and all the person's ``driver_ids``.

    Drivers are one person if they share a known birth date and their names differ only in case,
    white space and diacritics.
    """
    names = [name_key(F.col(c)).alias(f"_{c}") for c in ("forename", "surname")]
    keyed = drivers.select("driver_id", "dob", *names)
    known = F.col("dob").isNotNull() & F.col("_forename").isNotNull() & F.col("_surname").isNotNull()
    keyed = keyed.withColumn("_alone", F.when(~known, F.col("driver_id")))
    grouped = keyed.groupBy("dob", "_forename", "_surname", "_alone").agg(F.sort_array(F.collect_set("driver_id")).alias("driver_ids"))
    return grouped.select(F.explode("driver_ids").alias("driver_id"), F.col("driver_ids")[0].alias("person_id"), "driver_ids")


def merged_driver_careers(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Career totals of each person with a start, whatever ids they raced under.

    Two ids of one person in the same race are one start, with the better position and both points.
    """
    started = starts(current_results(results)).join(persons(drivers), "driver_id")
    races = started.groupBy("person_id", "race_id").agg(
        F.min("position").alias("position"), F.sum("points").alias("points"), F.first("driver_ids").alias("driver_ids")
    )
    return races.groupBy("person_id").agg(
        F.first("driver_ids").alias("driver_ids"),
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
        F.sum("points").alias("points"),
    )
