"""The race report: pit-stop means, finishing order, driver codes, age and
win extremes per race, age ranges and trends.

Each analysis has a default mode that answers its question and a literal
mode (``literal=True``) that keeps the report's legacy definitions:
text-typed comparisons, ages measured at a fixed date and all-pairs matches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.ages import REPORT_AS_OF, age_days, calendar_years
from paddock.functions.names import filled_code
from paddock.functions.times import duration_seconds, exact_mean, plain_number
from paddock.operators.core import extreme_struct, pair_extremes, preview_top_n
from paddock.plans.common import CAR, current_results


def avg_pit_stop(pit_stops: DataFrame, literal: bool = False) -> DataFrame:
    """Mean pit stop duration in seconds per (driver_id, race_id).

    Default: exact repeats count once and both 'S.fff' and 'M:SS.fff' are
    read. Literal: every row counts and only plain numbers are read. A car
    whose durations are all unreadable keeps its row with a null mean.
    """
    if literal:
        rows = pit_stops.select("driver_id", "race_id", plain_number(F.col("duration")).alias("_s"))
    else:
        rows = pit_stops.distinct().select("driver_id", "race_id", duration_seconds(F.col("duration")).alias("_s"))
    return rows.groupBy("driver_id", "race_id").agg(exact_mean(F.col("_s")).alias("avg_duration"))


def pit_stop_by_finish(
    results: DataFrame, pit_stops: DataFrame, literal: bool = False, ordered: bool = True
) -> DataFrame:
    """Each finisher's mean pit stop next to their finishing position.

    Default: current results joined to the means on race and driver, ordered
    by race_id, position_order, driver_id unless ``ordered`` is off. Literal: every stored results row
    is paired with every race mean of the same driver (race_id taken from the
    means) and ordered by position as text.
    """
    if literal:
        means = avg_pit_stop(pit_stops, literal=True)
        return (
            results.select("driver_id", "position_order")
            .join(means, "driver_id")
            .select("driver_id", "position_order", "race_id", "avg_duration")
            .orderBy(F.col("position_order").cast("string"))
        )
    means = avg_pit_stop(pit_stops)
    rows = (
        current_results(results)
        .select("result_id", "race_id", "driver_id", "position_order")
        .join(means, ["race_id", "driver_id"])
        .select("result_id", "driver_id", "position_order", "race_id", "avg_duration")
    )
    return rows.orderBy("race_id", "position_order", "driver_id", "result_id") if ordered else rows


def with_driver_codes(by_finish: DataFrame, drivers: DataFrame) -> DataFrame:
    """Attach each driver's code, as stored, to pit-stop-by-finish rows.

    Rows of unknown drivers drop out. The input's mode carries through.
    """
    cols = [c for c in by_finish.columns if c != "driver_id"]
    return by_finish.join(drivers.select("driver_id", "code"), "driver_id").select(
        *([c for c in ("result_id",) if c in cols] + ["driver_id", "code"] + [c for c in cols if c != "result_id"])
    )


def pit_stop_rank(by_finish: DataFrame) -> DataFrame:
    """Rank each finisher's mean pit stop within the race, fastest first.

    Equal means share a rank with gaps after; a null mean has a null rank.
    """
    w = Window.partitionBy("race_id").orderBy(F.col("avg_duration").asc_nulls_last())
    return by_finish.withColumn(
        "pit_rank", F.when(F.col("avg_duration").isNotNull(), F.rank().over(w)).cast("int")
    )


def pit_stop_extremes(means: DataFrame) -> DataFrame:
    """Per race the slowest and the fastest mean pit stop, ties to the lowest driver_id."""
    out = pair_extremes(
        means, ["race_id"], "avg_duration", ["driver_id"], prefixes=("slowest_", "fastest_"), tie_breakers=["driver_id"]
    )
    return out.select(
        "race_id",
        "slowest_driver_id",
        F.col("slowest_avg_duration").alias("slowest_avg"),
        "fastest_driver_id",
        F.col("fastest_avg_duration").alias("fastest_avg"),
    )


def slowest_pit_stops_preview(means: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` slowest driver-race means, nulls last, then race_id, driver_id."""
    top = preview_top_n(means, [F.col("avg_duration").desc_nulls_last(), "race_id", "driver_id"], n)
    return top.select(F.col("rank").cast("int"), "driver_id", "race_id", "avg_duration")


def entrants(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Distinct (race_id, driver_id) of current results whose driver has a known dob."""
    cars = current_results(results).select(*CAR).distinct()
    return cars.join(
        drivers.where(F.col("dob").isNotNull()).select("driver_id", "dob", "forename", "surname"), "driver_id"
    )


_AGE_COLS = ("driver_id", "forename", "surname")


def age_extremes(
    results: DataFrame,
    drivers: DataFrame,
    races: DataFrame,
    literal: bool = False,
    as_of: dt.date = REPORT_AS_OF,
    ties: str = "lowest",
) -> DataFrame:
    """Oldest and youngest driver of each race, with names.

    Default: entrants only, completed calendar years on race day, one row per
    race, ties to the lowest driver_id; with ``ties="all"``, a row for each pair
    of a driver with the earliest and one with the latest birth date. Literal: ages in days at ``as_of``
    over every stored result; each extreme is matched to every driver of that
    age, entrant or not, every oldest match paired with every youngest match,
    and ages reported as days / 365 truncated.
    """
    out_cols = [
        "race_id", "oldest_age", "oldest_driver_id", "oldest_forename", "oldest_surname",
        "youngest_age", "youngest_driver_id", "youngest_forename", "youngest_surname",
    ]
    if literal:
        return _age_extremes_literal(results, drivers, as_of).select(*out_cols)
    if ties == "all":
        return _tied_age_extremes(entrants(results, drivers), races).select(*out_cols)
    ext = entrants(results, drivers).groupBy("race_id").agg(
        extreme_struct_dob(highest=False).alias("_old"),
        extreme_struct_dob(highest=True).alias("_young"),
    )
    ext = ext.join(races.select("race_id", "race_date"), "race_id")
    return ext.select(
        "race_id",
        calendar_years(F.col("_old.dob"), F.col("race_date")).alias("oldest_age"),
        *[F.col(f"_old.{c}").alias(f"oldest_{c}") for c in _AGE_COLS],
        calendar_years(F.col("_young.dob"), F.col("race_date")).alias("youngest_age"),
        *[F.col(f"_young.{c}").alias(f"youngest_{c}") for c in _AGE_COLS],
    )


def _tied_age_extremes(entered: DataFrame, races: DataFrame) -> DataFrame:
    ends = entered.groupBy("race_id").agg(F.min("dob").alias("_first"), F.max("dob").alias("_last"))
    ends = ends.join(races.select("race_id", "race_date"), "race_id")

    def tied(end: str, role: str) -> DataFrame:
        return entered.withColumnRenamed("race_id", "_race").join(
            ends, (F.col("_race") == F.col("race_id")) & (F.col("dob") == F.col(end))
        ).select(
            "race_id",
            calendar_years(F.col("dob"), F.col("race_date")).alias(f"{role}_age"),
            *[F.col(c).alias(f"{role}_{c}") for c in _AGE_COLS],
        )

    return tied("_first", "oldest").join(tied("_last", "youngest"), "race_id")


def extreme_struct_dob(highest: bool):
    """min over (dob or reversed dob, driver_id, names): earliest or latest birth."""
    key = -F.unix_date("dob") if highest else F.unix_date("dob")
    return F.min(F.struct(key.alias("_k"), "driver_id", "dob", "forename", "surname"))


def _age_extremes_literal(results: DataFrame, drivers: DataFrame, as_of: dt.date) -> DataFrame:
    known = drivers.where(F.col("dob").isNotNull()).select(
        "driver_id", "forename", "surname", age_days("dob", as_of).alias("days")
    )
    ext = (
        results.select("race_id", "driver_id")
        .join(known.select("driver_id", "days"), "driver_id")
        .groupBy("race_id")
        .agg(F.max("days").alias("_max"), F.min("days").alias("_min"))
    )
    oldest = ext.join(known, F.col("_max") == F.col("days")).select(
        "race_id",
        (F.col("days") / 365).cast("int").alias("oldest_age"),
        *[F.col(c).alias(f"oldest_{c}") for c in _AGE_COLS],
    )
    youngest = ext.join(known, F.col("_min") == F.col("days")).select(
        "race_id",
        (F.col("days") / 365).cast("int").alias("youngest_age"),
        *[F.col(c).alias(f"youngest_{c}") for c in _AGE_COLS],
    )
    return oldest.join(youngest, "race_id")


def win_extremes(standings: DataFrame, drivers: DataFrame, literal: bool = False) -> DataFrame:
    """Per race the driver with the most and with the fewest season wins.

    Standings of unknown drivers drop out before ranking; ties go to the
    lowest driver_id. Default: numeric order, null wins ignored. Literal: wins
    compared as text ('9' above '10'); a null ranks last for "most" and first
    for "fewest".
    """
    named = standings.select("race_id", "driver_id", "wins").join(
        drivers.select("driver_id", "forename", "surname"), "driver_id"
    )
    payload = ["driver_id", "forename", "surname", "wins"]
    if not literal:
        rows = named.where(F.col("wins").isNotNull())
        agg = rows.groupBy("race_id").agg(
            extreme_struct(rows, "wins", ["driver_id"], payload, highest=True).alias("_most"),
            extreme_struct(rows, "wins", ["driver_id"], payload, highest=False).alias("_few"),
        )
    else:
        text = F.col("wins").cast("string")
        # max over (text, -driver_id): highest text, nulls below any text,
        # lowest driver_id among ties; min over (text, driver_id): nulls first.
        agg = named.groupBy("race_id").agg(
            F.max(F.struct(text.alias("_t"), (-F.col("driver_id")).alias("_d"), *payload)).alias("_most"),
            F.min(F.struct(text.alias("_t"), F.col("driver_id").alias("_d"), *payload)).alias("_few"),
        )
    return agg.select(
        "race_id",
        *[F.col(f"_most.{c}").alias(f"most_{c}") for c in payload],
        *[F.col(f"_few.{c}").alias(f"fewest_{c}") for c in payload],
    )


def age_range_by_race(
    results: DataFrame,
    drivers: DataFrame,
    races: DataFrame,
    pit_stops: DataFrame | None = None,
    literal: bool = False,
    as_of: dt.date = REPORT_AS_OF,
) -> DataFrame:
    """Oldest age, youngest age and their range per race, with year and name.

    Default: entrants of the race, completed calendar years on race day.
    Literal: drivers with a pit stop in the race and a result anywhere, ages
    as days at ``as_of`` / 365.25 truncated. The range subtracts whole years.
    """
    race_cols = races.select("race_id", "year", "name", "race_date")
    if literal:
        if pit_stops is None:
            raise ValueError("the literal age range needs pit_stops")
        cars = pit_stops.select(*CAR).distinct().join(results.select("driver_id").distinct(), "driver_id", "left_semi")
        aged = cars.join(drivers.where(F.col("dob").isNotNull()).select("driver_id", "dob"), "driver_id").select(
            "race_id", (age_days("dob", as_of) / 365.25).cast("int").alias("age")
        )
        ranged = aged.groupBy("race_id").agg(F.max("age").alias("max_age"), F.min("age").alias("min_age"))
        ranged = ranged.join(race_cols, "race_id")
    else:
        # Extremes of age are those of dob, so aggregate dob first and join
        # the (small) race table once per race rather than once per entrant.
        ranged = (
            entrants(results, drivers)
            .groupBy("race_id")
            .agg(F.min("dob").alias("_first"), F.max("dob").alias("_last"))
            .join(race_cols, "race_id")
            .select(
                "race_id", "year", "name",
                calendar_years(F.col("_first"), F.col("race_date")).alias("max_age"),
                calendar_years(F.col("_last"), F.col("race_date")).alias("min_age"),
            )
        )
    return ranged.select(
        "race_id", "year", "name",
        F.col("max_age").cast("int"), F.col("min_age").cast("int"),
        (F.col("max_age") - F.col("min_age")).cast("int").alias("age_range"),
    )


# Questions the report asks -------------------------------------------------
def fill_driver_codes(drivers: DataFrame) -> DataFrame:
    """Each driver's code as stored and filled from the surname where missing."""
    return drivers.select("driver_id", "code", filled_code(F.col("code"), F.col("surname")).alias("code_filled"))


def win_loss_record(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running career wins and losses of each driver up to and including each start.

    A start is a win when any of its current rows has position_order 1.
    Starts are ordered by race_date, then race_id, across seasons.
    """
    s = current_results(results).groupBy(*CAR).agg(
        F.max((F.col("position_order") == 1).cast("int")).alias("_win")
    )
    s = s.join(races.select("race_id", "race_date"), "race_id")
    w = Window.partitionBy("driver_id").orderBy("race_date", "race_id").rowsBetween(Window.unboundedPreceding, 0)
    return s.select(
        "race_id",
        "driver_id",
        F.sum("_win").over(w).cast("bigint").alias("wins"),
        F.sum(1 - F.col("_win")).over(w).cast("bigint").alias("losses"),
    )


def win_loss_leaders(record: DataFrame) -> DataFrame:
    """Per race the entrant with the most career wins and the one with the
    most career losses so far; ties to the lowest driver_id."""
    agg = record.groupBy("race_id").agg(
        extreme_struct(record, "wins", ["driver_id"], ["driver_id"], highest=True).alias("_w"),
        extreme_struct(record, "losses", ["driver_id"], ["driver_id"], highest=True).alias("_l"),
    )
    return agg.select(
        "race_id",
        F.col("_w.driver_id").alias("most_wins_driver_id"),
        F.col("_w.wins").alias("most_wins"),
        F.col("_l.driver_id").alias("most_losses_driver_id"),
        F.col("_l.losses").alias("most_losses"),
    )


def age_trend_by_year(results: DataFrame, drivers: DataFrame, races: DataFrame) -> DataFrame:
    """Mean entrant age on race day per season and its change from the
    previous season present.

    One weight per distinct (race, driver) entry. The yearly rows are few, so
    the final lag runs over a single small partition.
    """
    e = (
        current_results(results)
        .select(*CAR)
        .distinct()
        .join(races.select("race_id", "year", "race_date"), "race_id")
        .join(drivers.where(F.col("dob").isNotNull()).select("driver_id", "dob"), "driver_id")
    )
    yearly = e.groupBy("year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.datediff("race_date", "dob").cast("bigint")).alias("_days"),
    )
    yearly = yearly.withColumn("avg_age", F.col("_days") / F.col("entries") / F.lit(365.25))
    w = Window.orderBy("year")
    return yearly.select(
        "year", "entries", "avg_age", (F.col("avg_age") - F.lag("avg_age").over(w)).alias("change")
    )


def season_findings(results: DataFrame, races: DataFrame, drivers: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """The report's conclusions, season by season.

    Mean age of the oldest and the youngest entrant and their mean range, over races with an entrant of known
    age, and how closely slow pit stops go with late finishes (Pearson correlation of each result's mean stop
    with its finishing order). The correlation is null where either of them never varies.
    """
    ages = age_range_by_race(results, drivers, races).groupBy("year").agg(
        F.count(F.lit(1)).alias("races"), *[F.avg(c).alias(name) for c, name in (("max_age", "avg_oldest"), ("min_age", "avg_youngest"), ("age_range", "avg_range"))]
    )
    stops = pit_stop_by_finish(results, pit_stops, ordered=False).where(F.col("avg_duration").isNotNull()).join(races.select("race_id", "year"), "race_id")
    sides = ("avg_duration", "position_order")
    varies = F.lit(True)
    for side in sides:
        varies &= F.min(side) < F.max(side)
    corr = stops.groupBy("year").agg(F.when(varies, F.corr(*sides)).alias("pit_finish_corr"))
    return ages.join(corr, "year", "left")


def race_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """One line of facts for each race: entrants, their extreme ages, season wins and mean pit stops.

    Facts without anything to go by are null, and a race without results has 0 entrants.
    """
    pit, res, drv, rac, st = (tables[n] for n in ("pit_stops", "results", "drivers", "races", "driver_standings"))
    entered = current_results(res).groupBy("race_id").agg(F.countDistinct("driver_id").alias("entrants"))
    ages = age_range_by_race(res, drv, rac).select("race_id", "max_age", "min_age")
    wins = st.join(drv.select("driver_id"), "driver_id", "left_semi").groupBy("race_id").agg(F.max("wins").alias("most_wins"), F.min("wins").alias("fewest_wins"))
    stops = avg_pit_stop(pit).groupBy("race_id").agg(F.max("avg_duration").alias("slowest_avg"), F.min("avg_duration").alias("fastest_avg"))
    facts = rac.select("race_id", "year", "name").distinct()
    for part in (entered, ages, wins, stops):
        facts = facts.join(part, "race_id", "left")
    return facts.fillna(0, ["entrants"])
