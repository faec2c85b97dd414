"""Entry points: each job reads the tables it needs from a base path and
returns its result as a DataFrame (lazy; nothing is collected).

Tables are read as ``<base>/<table>.parquet`` with their declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import ages
from paddock.functions.times import duration_seconds
from paddock.operators import core as operators

from paddock.plans import (
    careers, common, exports, fact_sheets, forecasts, graphs, laps, pace, passes, previews, qualifying, quality, ratings, report, seasons, titles,
)
from paddock.session import fresh_path
from paddock.sources import versions
from paddock.sources.schemas import REPORT_TABLES, TABLES
from paddock.sources.tables import read_table, read_tables, table_path
from paddock.streaming import live


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


# Race report ---------------------------------------------------------------
def avg_pit_stop(spark: SparkSession, base: str) -> DataFrame:
    (pit,) = _t(spark, base, "pit_stops")
    return report.avg_pit_stop(pit)


def avg_pit_stop_literal(spark: SparkSession, base: str) -> DataFrame:
    (pit,) = _t(spark, base, "pit_stops")
    return report.avg_pit_stop(pit, literal=True)


def pit_stop_by_finish(spark: SparkSession, base: str) -> DataFrame:
    res, pit = _t(spark, base, "results", "pit_stops")
    return report.pit_stop_by_finish(res, pit)


def pit_stop_by_finish_literal(spark: SparkSession, base: str) -> DataFrame:
    res, pit = _t(spark, base, "results", "pit_stops")
    return report.pit_stop_by_finish(res, pit, literal=True)


def with_driver_codes(spark: SparkSession, base: str) -> DataFrame:
    res, pit, drv = _t(spark, base, "results", "pit_stops", "drivers")
    return report.with_driver_codes(report.pit_stop_by_finish(res, pit), drv)


def with_driver_codes_literal(spark: SparkSession, base: str) -> DataFrame:
    res, pit, drv = _t(spark, base, "results", "pit_stops", "drivers")
    return report.with_driver_codes(report.pit_stop_by_finish(res, pit, literal=True), drv)


def age_extremes(spark: SparkSession, base: str) -> DataFrame:
    res, drv, rac = _t(spark, base, "results", "drivers", "races")
    return report.age_extremes(res, drv, rac)


def age_extremes_all_ties(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of an oldest and a youngest entrant of each race."""
    res, drv, rac = _t(spark, base, "results", "drivers", "races")
    return report.age_extremes(res, drv, rac, ties="all")


def age_extremes_literal(spark: SparkSession, base: str) -> DataFrame:
    res, drv, rac = _t(spark, base, "results", "drivers", "races")
    return report.age_extremes(res, drv, rac, literal=True)


def win_extremes(spark: SparkSession, base: str) -> DataFrame:
    st, drv = _t(spark, base, "driver_standings", "drivers")
    return report.win_extremes(st, drv)


def win_extremes_literal(spark: SparkSession, base: str) -> DataFrame:
    st, drv = _t(spark, base, "driver_standings", "drivers")
    return report.win_extremes(st, drv, literal=True)


def age_range_by_race(spark: SparkSession, base: str) -> DataFrame:
    res, drv, rac = _t(spark, base, "results", "drivers", "races")
    return report.age_range_by_race(res, drv, rac)


def age_range_by_race_literal(spark: SparkSession, base: str) -> DataFrame:
    res, drv, rac, pit = _t(spark, base, "results", "drivers", "races", "pit_stops")
    return report.age_range_by_race(res, drv, rac, pit, literal=True)


def pit_stop_rank(spark: SparkSession, base: str) -> DataFrame:
    res, pit = _t(spark, base, "results", "pit_stops")
    return report.pit_stop_rank(report.pit_stop_by_finish(res, pit, ordered=False))


def pit_stop_extremes(spark: SparkSession, base: str) -> DataFrame:
    (pit,) = _t(spark, base, "pit_stops")
    return report.pit_stop_extremes(report.avg_pit_stop(pit))


def preview_top_n(spark: SparkSession, base: str) -> DataFrame:
    (pit,) = _t(spark, base, "pit_stops")
    return report.slowest_pit_stops_preview(report.avg_pit_stop(pit), 20)


def fill_driver_codes(spark: SparkSession, base: str) -> DataFrame:
    (drv,) = _t(spark, base, "drivers")
    return report.fill_driver_codes(drv)


def win_loss_record(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return report.win_loss_record(res, rac)


def win_loss_leaders(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return report.win_loss_leaders(report.win_loss_record(res, rac))


def age_trend_by_year(spark: SparkSession, base: str) -> DataFrame:
    res, drv, rac = _t(spark, base, "results", "drivers", "races")
    return report.age_trend_by_year(res, drv, rac)


def season_findings(spark: SparkSession, base: str) -> DataFrame:
    return report.season_findings(*_t(spark, base, "results", "races", "drivers", "pit_stops"))


def result_previews(spark: SparkSession, base: str) -> DataFrame:
    return previews.result_previews(read_tables(spark, base, *REPORT_TABLES))


# Careers and teams ---------------------------------------------------------
def podium_streaks(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return careers.podium_streaks(res, rac)


def rolling_form(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return careers.rolling_form(res, rac)


def retirement_rate(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return careers.retirement_rate(res, rac)


def driver_career_summary(spark: SparkSession, base: str) -> DataFrame:
    res, rac, drv = _t(spark, base, "results", "races", "drivers")
    return careers.driver_career_summary(res, rac, drv)


def nationality_by_decade(spark: SparkSession, base: str) -> DataFrame:
    res, rac, drv = _t(spark, base, "results", "races", "drivers")
    return careers.nationality_by_decade(res, rac, drv)


def age_at_first_win(spark: SparkSession, base: str) -> DataFrame:
    res, rac, drv = _t(spark, base, "results", "races", "drivers")
    return careers.age_at_first_win(res, rac, drv)


def youngest_winners_top_k(spark: SparkSession, base: str) -> DataFrame:
    res, rac, drv = _t(spark, base, "results", "races", "drivers")
    return careers.youngest_winners(careers.age_at_first_win(res, rac, drv), drv, 10)


def grid_to_finish_gain(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return careers.grid_to_finish_gain(res, rac)


def driver_points_share(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return careers.driver_points_share(res, rac)


def season_summary(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return careers.season_summary(res, rac)


def teammate_head_to_head(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return careers.teammate_head_to_head(res, rac)


def driver_code_collisions(spark: SparkSession, base: str) -> DataFrame:
    drv, res, rac = _t(spark, base, "drivers", "results", "races")
    return careers.driver_code_collisions(drv, res, rac)


def driver_age_bases(spark: SparkSession, base: str) -> DataFrame:
    (drv,) = _t(spark, base, "drivers")
    return careers.driver_age_bases(drv)


def approx_distinct_drivers_per_season(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return careers.approx_distinct_drivers_per_season(res, rac)


def merged_driver_careers(spark: SparkSession, base: str) -> DataFrame:
    res, drv = _t(spark, base, "results", "drivers")
    return careers.merged_driver_careers(res, drv)


# Championships -------------------------------------------------------------
def season_driver_standings(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return seasons.season_driver_standings(res, rac)


def points_rescored(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return seasons.points_rescored(res, rac)


def championship_clinch(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return seasons.championship_clinch(res, rac)


def standings_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    st, res, rac = _t(spark, base, "driver_standings", "results", "races")
    return seasons.standings_reconciliation(st, seasons.season_driver_standings(res, rac))


def constructor_season_points(spark: SparkSession, base: str) -> DataFrame:
    res, rac, con = _t(spark, base, "results", "races", "constructors")
    return seasons.constructor_season_points(res, rac, con)


def race_calendar_gaps(spark: SparkSession, base: str) -> DataFrame:
    (rac,) = _t(spark, base, "races")
    return seasons.race_calendar_gaps(rac)


def amended_season_tables(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return seasons.amended_season_tables(res, rac)


def driver_elo_rating_by_series(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return ratings.season_ratings(res, rac)


def season_demands_and_ages(spark: SparkSession, base: str) -> DataFrame:
    return seasons.season_demands_and_ages(*_t(spark, base, "results", "races", "drivers", "circuits"))


def title_chances(spark: SparkSession, base: str) -> DataFrame:
    return titles.title_chances(*_t(spark, base, "results", "races"))


def podium_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecasts.podium_forecast(*_t(spark, base, "results", "races", "qualifying"))


# Lap timing ----------------------------------------------------------------
def _laps(spark: SparkSession, base: str) -> DataFrame:
    return common.laps(read_table(spark, base, "lap_times"))


def fastest_lap_per_race(spark: SparkSession, base: str) -> DataFrame:
    return laps.fastest_lap_per_race(_laps(spark, base))


def circuit_lap_record(spark: SparkSession, base: str) -> DataFrame:
    return laps.circuit_lap_record(_laps(spark, base), read_table(spark, base, "races"))


def lap_time_consistency(spark: SparkSession, base: str) -> DataFrame:
    return laps.lap_time_consistency(_laps(spark, base), read_table(spark, base, "pit_stops"))


def pit_stop_strategy(spark: SparkSession, base: str) -> DataFrame:
    res, pit = _t(spark, base, "results", "pit_stops")
    return laps.pit_stop_strategy(res, pit)


def stint_lengths(spark: SparkSession, base: str) -> DataFrame:
    return laps.stint_lengths(_laps(spark, base), read_table(spark, base, "pit_stops"))


def lap_position_changes(spark: SparkSession, base: str) -> DataFrame:
    return laps.lap_position_changes(_laps(spark, base))


def laps_led(spark: SparkSession, base: str) -> DataFrame:
    return laps.laps_led(_laps(spark, base))


def gap_to_leader(spark: SparkSession, base: str) -> DataFrame:
    return laps.gap_to_leader(_laps(spark, base))


def laps_since_pit(spark: SparkSession, base: str) -> DataFrame:
    return laps.laps_since_pit(_laps(spark, base), read_table(spark, base, "pit_stops"))


def pit_time_loss(spark: SparkSession, base: str) -> DataFrame:
    return laps.pit_time_loss(_laps(spark, base), read_table(spark, base, "pit_stops"))


def first_lap_gains(spark: SparkSession, base: str) -> DataFrame:
    return laps.first_lap_gains(read_table(spark, base, "results"), _laps(spark, base))


def results_lap_check(spark: SparkSession, base: str) -> DataFrame:
    return laps.results_lap_check(read_table(spark, base, "results"), _laps(spark, base))


def lap_time_repair(spark: SparkSession, base: str) -> DataFrame:
    return laps.lap_time_repair(read_table(spark, base, "lap_times"))


def approx_lap_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return laps.approx_lap_time_quantiles(_laps(spark, base), read_table(spark, base, "races"))


def sampled_laps(spark: SparkSession, base: str) -> DataFrame:
    return laps.sampled_laps(_laps(spark, base))


def on_track_passes(spark: SparkSession, base: str) -> DataFrame:
    return passes.on_track_passes(_laps(spark, base), read_table(spark, base, "pit_stops"))


def tyre_wear_by_circuit(spark: SparkSession, base: str) -> DataFrame:
    return laps.tyre_wear_by_circuit(_laps(spark, base), *_t(spark, base, "pit_stops", "races"))


def race_replay(spark: SparkSession, base: str) -> DataFrame:
    return laps.race_replay(_laps(spark, base))


def lap_analysis_table(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Build the lap analysis table at ``table_path`` (a fresh one when not given) and read it back.

    Each run writes a complete new version, stored by ``year``; the latest is the table.
    """
    path = table_path or fresh_path(spark, "lap_analysis_table")
    rac, res, pit = _t(spark, base, "races", "results", "pit_stops")
    table = laps.lap_analysis(_laps(spark, base), rac, res, pit)
    written = versions.write_next(spark, table, path, partition_by="year")
    return spark.read.schema(table.schema).parquet(written).select(*table.columns)


# Qualifying ----------------------------------------------------------------
def qualifying_times(spark: SparkSession, base: str) -> DataFrame:
    return qualifying.qualifying_times(read_table(spark, base, "qualifying"))


def qualifying_pole_gap(spark: SparkSession, base: str) -> DataFrame:
    return qualifying.qualifying_pole_gap(read_table(spark, base, "qualifying"))


def driver_and_car_pace(spark: SparkSession, base: str) -> DataFrame:
    return pace.driver_and_car_pace(*_t(spark, base, "qualifying", "races"))


# Data quality --------------------------------------------------------------
def pit_stop_typing(spark: SparkSession, base: str) -> DataFrame:
    return quality.pit_stop_typing(read_table(spark, base, "pit_stops"))


def orphan_reference_audit(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_reference_audit(read_tables(spark, base, *TABLES))


def duplicate_row_audit(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_row_audit(read_tables(spark, base, *TABLES))


def driver_name_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return quality.driver_name_duplicates(read_table(spark, base, "drivers"))


def raw_table_ingest(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    out = out_path or fresh_path(spark, "raw_table_ingest")
    return quality.ingest_tables(spark, read_tables(spark, base, *REPORT_TABLES), out)


def results_latest_upsert(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Merge the published results into a keyed table of current results.

    The table at ``table_path`` (a fresh one when not given) is read at its
    latest version, merged with the results table and written as the next
    version, which is returned.
    """
    path = table_path or fresh_path(spark, "results_latest_upsert")
    existing = versions.read_latest(spark, path, TABLES["results"])
    merged = quality.merge_latest(existing, read_table(spark, base, "results"), "result_id", "published_at")
    return spark.read.schema(TABLES["results"]).parquet(versions.write_next(spark, merged, path))


def standings_merge(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Merge the standings into a table keyed by standing_id; rows naming
    unknown drivers are appended to a quarantine table beside it."""
    path = table_path or fresh_path(spark, "standings_merge")
    existing = versions.read_latest(spark, f"{path}/table", TABLES["driver_standings"])
    table, quarantine = quality.merge_standings(
        existing, read_table(spark, base, "driver_standings"), read_table(spark, base, "drivers")
    )
    written = versions.write_next(spark, table, f"{path}/table")
    previous = versions.read_latest(spark, f"{path}/quarantine", TABLES["driver_standings"])
    held = quarantine if previous is None else previous.unionByName(quarantine).distinct()
    versions.write_next(spark, held, f"{path}/quarantine")
    return spark.read.schema(TABLES["driver_standings"]).parquet(written)


# Exports -------------------------------------------------------------------
def race_report_export(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    out = out_path or fresh_path(spark, "race_report_export")
    return exports.export_report(spark, read_tables(spark, base, *REPORT_TABLES), out)


def race_fact_sheets(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Write one JSON document per race, a line each, and read them back."""
    out = out_path or fresh_path(spark, "race_fact_sheets")
    names = ("races", "results", "drivers", "constructors", "circuits", "result_status", "pit_stops")
    sheets = fact_sheets.race_fact_sheets(read_tables(spark, base, *names))
    sheets.write.option("ignoreNullFields", "false").json(out)
    return spark.read.schema(sheets.schema).json(out)


def results_sorted_export(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    out = out_path or fresh_path(spark, "results_sorted_export")
    res, rac = _t(spark, base, "results", "races")
    return exports.export_sorted_results(spark, res, rac, out)


def csv_export_round_trip(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    out = out_path or fresh_path(spark, "csv_export_round_trip")
    return exports.csv_round_trip(spark, read_table(spark, base, "drivers"), out, TABLES["drivers"])


# Driver graphs -------------------------------------------------------------
def teammate_components(spark: SparkSession, base: str) -> DataFrame:
    return graphs.teammate_components(read_table(spark, base, "results"))


def driver_dominance_rank(spark: SparkSession, base: str) -> DataFrame:
    res, rac = _t(spark, base, "results", "races")
    return graphs.dominance_rank(res, rac)


# Live timing (Structured Streaming) ------------------------------------------
# With ``run_path`` a job keeps its tables and checkpoints in that folder. Called again with
# the same folder, after a stop or once more files have arrived, it goes on where it ended.
def _clean_feed(spark: SparkSession, base: str, run: str) -> str:
    """Run the lap-cleaning stream over the feed; returns the laps table path."""
    laps_path = f"{run}/laps"
    feed = live.feed_stream(spark, table_path(base, "lap_times"))
    live.run_clean_laps(spark, feed, laps_path, f"{run}/checkpoints/laps")
    return laps_path


def live_lap_dedup(spark: SparkSession, base: str, run_path: str | None = None) -> DataFrame:
    run = run_path or fresh_path(spark, "live_lap_dedup")
    laps_path = _clean_feed(spark, base, run)
    return live.read_laps(spark, laps_path).drop("received_at")


def late_lap_quarantine(spark: SparkSession, base: str, run_path: str | None = None) -> DataFrame:
    run = run_path or fresh_path(spark, "late_lap_quarantine")
    feed = live.feed_stream(spark, table_path(base, "lap_times"))
    live.run_append(live.late_messages(feed), f"{run}/quarantine", f"{run}/checkpoints/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def live_race_order(spark: SparkSession, base: str, run_path: str | None = None) -> DataFrame:
    run = run_path or fresh_path(spark, "live_race_order")
    laps_path = _clean_feed(spark, base, run)
    live.run_keyed(live.running_order(live.laps_stream(spark, laps_path)), f"{run}/order", f"{run}/checkpoints/order")
    return live.read_keyed(spark, f"{run}/order", ["race_id", "driver_id"])


def live_fastest_lap(spark: SparkSession, base: str, run_path: str | None = None) -> DataFrame:
    run = run_path or fresh_path(spark, "live_fastest_lap")
    laps_path = _clean_feed(spark, base, run)
    live.run_keyed(live.fastest_lap(live.laps_stream(spark, laps_path)), f"{run}/fastest", f"{run}/checkpoints/fastest")
    return live.read_keyed(spark, f"{run}/fastest", ["race_id"])


def lap_count_windows(spark: SparkSession, base: str, run_path: str | None = None) -> DataFrame:
    run = run_path or fresh_path(spark, "lap_count_windows")
    laps_path = _clean_feed(spark, base, run)
    live.run_append(live.lap_count_windows(live.laps_stream(spark, laps_path)), f"{run}/windows", f"{run}/checkpoints/windows")
    emitted = spark.read.schema(live.lap_count_windows(live.read_laps(spark, laps_path), False).schema).parquet(f"{run}/windows")
    return live.closed_and_open(spark, emitted, live.read_laps(spark, laps_path), live.lap_count_windows, ["race_id", "window_start"])


def car_stoppage_sessions(spark: SparkSession, base: str, run_path: str | None = None) -> DataFrame:
    run = run_path or fresh_path(spark, "car_stoppage_sessions")
    laps_path = _clean_feed(spark, base, run)
    live.run_append(live.stoppage_sessions(live.laps_stream(spark, laps_path)), f"{run}/sessions", f"{run}/checkpoints/sessions")
    emitted = spark.read.schema(live.stoppage_sessions(live.read_laps(spark, laps_path), False).schema).parquet(f"{run}/sessions")
    return live.closed_and_open(
        spark, emitted, live.read_laps(spark, laps_path), live.stoppage_sessions, ["race_id", "driver_id", "session_start"]
    )


def live_pit_stop_mean(spark: SparkSession, base: str, run_path: str | None = None) -> DataFrame:
    run = run_path or fresh_path(spark, "live_pit_stop_mean")
    stream = live.pit_stop_stream(spark, table_path(base, "pit_stops"))
    live.run_keyed(live.pit_stop_means(stream), f"{run}/means", f"{run}/checkpoints/means")
    return live.read_keyed(spark, f"{run}/means", ["race_id"])


# Generic operators on the archive tables -----------------------------------
def project(spark: SparkSession, base: str) -> DataFrame:
    """Finishing order and driver of every results row, duplicates kept."""
    return read_table(spark, base, "results").select("position_order", "driver_id")


def derive_column(spark: SparkSession, base: str) -> DataFrame:
    """Drivers with their birth year added and surname lower-cased in place."""
    drv = read_table(spark, base, "drivers")
    return drv.withColumns({"birth_year": F.year("dob"), "surname": F.lower("surname")})


def prefix_columns(spark: SparkSession, base: str) -> DataFrame:
    return operators.prefix_columns(read_table(spark, base, "drivers"), "oldest_", ["driver_id", "forename", "surname"])


def drop_columns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "drivers").drop("code", "dob")


def filter_equals(spark: SparkSession, base: str) -> DataFrame:
    """Results rows of race winners."""
    return read_table(spark, base, "results").where(F.col("position_order") == 1)


def join_on_keys(spark: SparkSession, base: str) -> DataFrame:
    """Standings with the driver's details; the key appears once, first."""
    st, drv = _t(spark, base, "driver_standings", "drivers")
    return st.join(drv, ["driver_id"], "inner")


def join_on_value(spark: SparkSession, base: str) -> DataFrame:
    """Each race's earliest entrant birth date matched to every driver born that day."""
    res, drv = _t(spark, base, "results", "drivers")
    earliest = report.entrants(res, drv).groupBy("race_id").agg(F.min("dob").alias("earliest_dob"))
    matched = operators.join_on_value(earliest, drv, "earliest_dob", "dob")
    return matched.select("race_id", "earliest_dob", "driver_id", "forename", "surname")


def pair_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Per race the slowest and fastest car means side by side, every tied pair kept."""
    means = report.avg_pit_stop(read_table(spark, base, "pit_stops"))
    return operators.pair_extremes(
        means, ["race_id"], "avg_duration", ["driver_id"], prefixes=("slowest_", "fastest_"), ties="all"
    )


def group_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean pit stop seconds per race over every row."""
    pit = read_table(spark, base, "pit_stops").withColumn("duration", duration_seconds(F.col("duration")))
    return operators.group_mean(pit, ["race_id"], "duration")


def group_min_max(spark: SparkSession, base: str) -> DataFrame:
    return operators.group_min_max(read_table(spark, base, "driver_standings"), ["race_id"], "wins")


def row_number_in_group(spark: SparkSession, base: str) -> DataFrame:
    st = read_table(spark, base, "driver_standings")
    return operators.row_number_in_group(st, ["race_id"], [F.col("wins").desc(), "driver_id"])


def top_per_group(spark: SparkSession, base: str) -> DataFrame:
    st = read_table(spark, base, "driver_standings")
    return operators.top_per_group(st, ["race_id"], [F.col("wins").desc(), "driver_id"], n=1)


def global_sort(spark: SparkSession, base: str) -> DataFrame:
    """Current results in finishing order, then race, then result id."""
    cur = common.current_results(read_table(spark, base, "results"))
    return cur.select("result_id", "race_id", "driver_id", "position_order").orderBy("position_order", "race_id", "result_id")


def age_days(spark: SparkSession, base: str) -> DataFrame:
    drv = read_table(spark, base, "drivers")
    return drv.select("driver_id", "dob", ages.age_days("dob", ages.REPORT_AS_OF).alias("age_days"))


def age_years(spark: SparkSession, base: str) -> DataFrame:
    drv = read_table(spark, base, "drivers")
    return drv.select(
        "driver_id", "dob",
        ages.age_years("dob", ages.REPORT_AS_OF, 365).alias("age_365"),
        ages.age_years("dob", ages.REPORT_AS_OF, 365.25).alias("age_365_25"),
        ages.age_years("dob", ages.REPORT_AS_OF, "calendar").alias("age_calendar"),
    )


def value_spread(spark: SparkSession, base: str) -> DataFrame:
    """Spread of season wins among each race's standings."""
    mm = operators.group_min_max(read_table(spark, base, "driver_standings"), ["race_id"], "wins")
    return mm.withColumn("wins_spread", ages.value_spread(F.col("max_wins"), F.col("min_wins")))


def csv_export(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """The age-range analysis exported as headered CSV and read back typed."""
    res, drv, rac = _t(spark, base, "results", "drivers", "races")
    result = report.age_range_by_race(res, drv, rac)
    out = out_path or fresh_path(spark, "csv_export")
    return exports.csv_round_trip(spark, result, out, result.schema)
