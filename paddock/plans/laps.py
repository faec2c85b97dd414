"""Analyses of the lap-timing feed: fastest laps, stints, gaps and pit losses.

Every analysis starts from ``common.laps``: one row per car and lap,
partitioned by car, so per-car windows run without further shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.times import lap_time_ms, micros_between, millis_between
from paddock.plans.common import CAR, LAP_KEY, current_results, pit_laps

def _by_car_lap():
    return Window.partitionBy(*CAR).orderBy("lap")


def fastest_lap_per_race(lap_rows: DataFrame) -> DataFrame:
    """The fastest lap of each race; ties to the lowest driver_id, then lap."""
    timed = lap_rows.where(F.col("lap_ms").isNotNull())
    best = timed.groupBy("race_id").agg(F.min(F.struct("lap_ms", "driver_id", "lap")).alias("_b"))
    return best.select("race_id", "_b.driver_id", "_b.lap", "_b.lap_ms")


def circuit_lap_record(lap_rows: DataFrame, races: DataFrame) -> DataFrame:
    """The fastest lap ever at each circuit; ties to the earliest race day,
    then race_id, driver_id and lap.

    Laps are reduced to each race's fastest before the join, so the race
    table meets one row per race rather than the whole feed.
    """
    per_race = fastest_lap_per_race(lap_rows)
    joined = per_race.join(races.select("race_id", "circuit_id", "year", "race_date"), "race_id")
    best = joined.groupBy("circuit_id").agg(
        F.min(F.struct("lap_ms", "race_date", "race_id", "driver_id", "lap", "year")).alias("_b")
    )
    return best.select("circuit_id", "_b.race_id", "_b.year", "_b.driver_id", "_b.lap", "_b.lap_ms")


def lap_time_consistency(lap_rows: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each car's clean laps
    (not lap 1, not a pit lap, timed), for cars with at least two."""
    clean = _clean_laps(lap_rows, pit_stops)
    agg = clean.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("clean_laps"),
        F.avg("lap_ms").alias("mean_ms"),
        F.stddev_samp("lap_ms").alias("stddev_ms"),
    )
    return agg.where(F.col("clean_laps") >= 2)


def _clean_laps(lap_rows: DataFrame, pit_stops: DataFrame) -> DataFrame:
    return lap_rows.where((F.col("lap") != 1) & F.col("lap_ms").isNotNull()).join(
        pit_laps(pit_stops), list(LAP_KEY), "left_anti"
    )


def pit_stop_strategy(results: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """How many cars in each race made 0, 1, 2, ... pit stops."""
    cars = current_results(results).select(*CAR).distinct()
    stops = pit_stops.groupBy(*CAR).agg(F.countDistinct("stop").alias("_s"))
    per_car = cars.join(stops, list(CAR), "left").select("race_id", F.coalesce("_s", F.lit(0)).cast("bigint").alias("stops"))
    return per_car.groupBy("race_id", "stops").agg(F.count(F.lit(1)).alias("cars"))


def stint_lengths(lap_rows: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Split each car's race into stints between pit stops.

    Stint 1 starts at lap 1 and each pit lap p below the car's last lap
    starts a stint at p + 1. A lap belongs to the stint with the latest start
    not after it; counting stint starts in one per-car window over starts and
    laps together assigns laps without a range join.
    """
    last = lap_rows.groupBy(*CAR).agg(F.max("lap").alias("_last"))
    pits = pit_laps(pit_stops).join(last, list(CAR)).where((F.col("lap") < F.col("_last")) & (F.col("lap") >= 1))
    begin = pits.select(*CAR, (F.col("lap") + 1).alias("first_lap")).unionByName(
        last.select(*CAR, F.lit(1).alias("first_lap"))
    ).distinct()
    by_start = Window.partitionBy(*CAR).orderBy("first_lap")
    stints = begin.join(last, list(CAR)).select(
        *CAR,
        F.row_number().over(by_start).cast("int").alias("stint"),
        "first_lap",
        F.coalesce(F.lead("first_lap").over(by_start) - 1, F.col("_last")).cast("int").alias("last_lap"),
    )
    events = stints.select(*CAR, F.col("first_lap").alias("_at"), F.lit(0).alias("_kind")).unionByName(
        lap_rows.select(*CAR, F.col("lap").alias("_at"), F.lit(1).alias("_kind"))
    )
    running = Window.partitionBy(*CAR).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    assigned = events.withColumn("stint", F.sum(1 - F.col("_kind")).over(running).cast("int")).where(F.col("_kind") == 1)
    counts = assigned.groupBy(*CAR, "stint").agg(F.count(F.lit(1)).alias("laps"))
    return stints.join(counts, [*CAR, "stint"], "left").select(
        *CAR, "stint", "first_lap", "last_lap", F.coalesce("laps", F.lit(0)).cast("bigint").alias("laps")
    )


def lap_position_changes(lap_rows: DataFrame) -> DataFrame:
    """Places each car gained and lost between consecutive laps."""
    prev = lap_rows.select(
        *CAR, "lap", "position",
        F.lag("lap").over(_by_car_lap()).alias("_pl"),
        F.lag("position").over(_by_car_lap()).alias("_pp"),
    )
    change = F.when((F.col("_pl") == F.col("lap") - 1), F.col("_pp") - F.col("position"))
    prev = prev.withColumn("_c", change)
    return prev.groupBy(*CAR).agg(
        F.coalesce(F.sum(F.when(F.col("_c") > 0, F.col("_c"))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("_c") < 0, -F.col("_c"))), F.lit(0)).cast("bigint").alias("places_lost"),
    )


def laps_led(lap_rows: DataFrame) -> DataFrame:
    """Laps each driver led (position 1) in each race."""
    return lap_rows.where(F.col("position") == 1).groupBy(*CAR).agg(F.count(F.lit(1)).alias("laps_led"))


def gap_to_leader(lap_rows: DataFrame) -> DataFrame:
    """Each car's gap in milliseconds to the first car across the line on each lap."""
    w = Window.partitionBy("race_id", "lap")
    return lap_rows.select(
        *LAP_KEY, millis_between(F.min("recorded_at").over(w), F.col("recorded_at")).alias("gap_ms")
    )


def laps_since_pit(lap_rows: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """For every lap the car's most recent earlier pit lap and its tyre age."""
    events = lap_rows.select(*CAR, "lap", F.lit(None).cast("int").alias("_pit"), F.lit(0).alias("_kind")).unionByName(
        pit_laps(pit_stops).select(*CAR, "lap", F.col("lap").alias("_pit"), F.lit(1).alias("_kind"))
    )
    # A pit event sorts after the lap with the same number, so only strictly
    # earlier pit laps are visible to a lap.
    w = Window.partitionBy(*CAR).orderBy("lap", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    out = events.withColumn("last_pit_lap", F.max("_pit").over(w)).where(F.col("_kind") == 0)
    return out.select(
        *LAP_KEY,
        F.col("last_pit_lap").cast("int"),
        (F.col("lap") - F.coalesce(F.col("last_pit_lap"), F.lit(0))).cast("int").alias("tyre_age"),
    )


def pit_time_loss(lap_rows: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Time each pit stop cost against the car's median clean lap."""
    median = _clean_laps(lap_rows, pit_stops).groupBy(*CAR).agg(F.median("lap_ms").alias("_median"))
    stops = pit_stops.where(F.col("stop").isNotNull()).groupBy(*CAR, "stop").agg(F.min("lap").alias("lap"))
    out = (
        stops.join(lap_rows.select(*LAP_KEY, "lap_ms"), list(LAP_KEY), "left")
        .join(median, list(CAR), "left")
    )
    return out.select(*CAR, "stop", "lap", (F.col("lap_ms") - F.col("_median")).alias("loss_ms"))


def first_lap_gains(results: DataFrame, lap_rows: DataFrame) -> DataFrame:
    """Places gained between the grid and the end of lap 1."""
    lap1 = lap_rows.where((F.col("lap") == 1) & F.col("position").isNotNull()).select(
        *CAR, F.col("position").alias("lap1_position")
    )
    cur = current_results(results).where(F.col("grid") > 0).select("result_id", *CAR, "grid")
    return cur.join(lap1, list(CAR)).select(
        "result_id", *CAR, "grid", "lap1_position", (F.col("grid") - F.col("lap1_position")).cast("int").alias("gain")
    )


def results_lap_check(results: DataFrame, lap_rows: DataFrame) -> DataFrame:
    """Results whose lap count disagrees with the laps the feed recorded."""
    feed = lap_rows.groupBy(*CAR).agg(F.count(F.lit(1)).alias("feed_laps"), F.max("lap").alias("feed_max_lap"))
    cur = current_results(results).select("result_id", *CAR, "laps")
    out = cur.join(feed, list(CAR), "left").withColumn("feed_laps", F.coalesce("feed_laps", F.lit(0)))
    agrees = F.coalesce(F.col("laps") == F.col("feed_laps"), F.lit(False)) & F.coalesce(
        F.col("laps") == F.col("feed_max_lap"), F.lit(False)
    )
    return out.where(~agrees).select("result_id", *CAR, "laps", "feed_laps", "feed_max_lap")


def lap_time_repair(lap_times: DataFrame) -> DataFrame:
    """One lap time in milliseconds for every feed row, with its source and
    whether the two fields agree."""
    parsed = lap_times.withColumn("_text", lap_time_ms(F.col("lap_time")))
    text, ms = F.col("_text"), F.col("milliseconds")
    return parsed.select(
        *LAP_KEY,
        "received_at",
        F.coalesce(ms, text).alias("lap_ms"),
        F.when(ms.isNotNull(), F.lit("milliseconds")).when(text.isNotNull(), F.lit("text")).otherwise(F.lit("none")).alias("source"),
        F.when(ms.isNotNull() & text.isNotNull(), ms == text).alias("agree"),
    )


def approx_lap_time_quantiles(lap_rows: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit.

    ``percentile_approx`` keeps a bounded sketch per circuit; its rank error
    is 1 / ``accuracy`` of the lap count.
    """
    timed = lap_rows.where(F.col("lap_ms").isNotNull()).select("race_id", "lap_ms")
    joined = timed.join(races.select("race_id", "circuit_id"), "race_id")
    agg = joined.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("lap_ms", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("circuit_id", "laps", F.col("_q")[0].cast("int").alias("p50_ms"), F.col("_q")[1].cast("int").alias("p90_ms"))


def sampled_laps(lap_rows: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """An independent ``fraction`` sample of laps, the same for the same seed.

    Each lap is kept by a hash of its key and the seed, so the sample does
    not depend on partitioning or task retries.
    """
    buckets = 1_000_000
    u = F.pmod(F.xxhash64("race_id", "driver_id", "lap", F.lit(seed)), F.lit(buckets))
    return lap_rows.where(u < F.lit(int(round(fraction * buckets)))).select(*LAP_KEY, "position", "lap_ms")


def lap_analysis(lap_rows: DataFrame, races: DataFrame, results: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Every lap with its season, circuit, team, grid place and whether the car stopped.

    Team and grid place come from the car's current result, that with the lowest id if there are several.
    What isn't known is null; no lap is left out.
    """
    cars = current_results(results).groupBy(*CAR).agg(F.min(F.struct("result_id", "constructor_id", "grid")).alias("_r"))
    return (
        lap_rows.join(races.select("race_id", "series", "year", "circuit_id"), "race_id", "left")
        .join(cars, list(CAR), "left")
        .join(pit_laps(pit_stops).withColumn("_pit", F.lit(True)), list(LAP_KEY), "left")
        .select(
            *LAP_KEY, "series", "year", "circuit_id", "_r.constructor_id", "_r.grid", "position", "lap_ms",
            F.col("_pit").isNotNull().alias("pit_lap"), "recorded_at",
        )
    )


def tyre_wear_by_circuit(lap_rows: DataFrame, pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Lap time that a car loses at each circuit with every lap on its tyres.

    The slope of a least-squares fit of lap time on tyre age over clean laps, which gives each stint a level
    of its own. Stints are summed up first, so the fit needs one row for each. Null if no stint has two clean laps.
    """
    aged = laps_since_pit(lap_rows, pit_stops)
    clean = _clean_laps(lap_rows, pit_stops).select(*LAP_KEY, F.col("lap_ms").cast("long").alias("_y")).join(aged, list(LAP_KEY))
    x, y = F.col("tyre_age").cast("long"), F.col("_y")
    stints = clean.groupBy(*CAR, "last_pit_lap").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_x"), F.sum(y).alias("_y"), F.sum(x * x).alias("_xx"), F.sum(x * y).alias("_xy")
    )
    spread = F.sum((F.col("_n") * F.col("_xx") - F.col("_x") * F.col("_x")) / F.col("_n"))
    shared = F.sum((F.col("_n") * F.col("_xy") - F.col("_x") * F.col("_y")) / F.col("_n"))
    return stints.join(races.select("race_id", "circuit_id"), "race_id").groupBy("circuit_id").agg(
        F.sum("_n").alias("clean_laps"), F.count(F.lit(1)).alias("stints"), F.when(spread > 0, shared / spread).alias("ms_per_lap")
    )


def race_replay(lap_rows: DataFrame) -> DataFrame:
    """Laps and place of every car at each full minute of a race, from its first lap on.

    Frames go from the first recorded time to the last, both rounded up. Each lap fills the frames until the
    car's next one; the last lap fills the rest of the race. Only last laps, one for each car, are joined to the
    race's end, so frames are dealt out one by one and a race with a very large field is never one task.
    """
    lap_rows = lap_rows.where(F.col("race_id").isNotNull())
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    minute = F.ceil(micros_between(start, F.col("recorded_at")) / 60_000_000)
    by_time = Window.partitionBy(*CAR).orderBy("recorded_at", "lap")
    best = F.max("lap").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    ahead = lap_rows.select(*LAP_KEY, "recorded_at", minute.alias("_from"), best.alias("_best")).where(F.col("_best").isNull() | (F.col("lap") > F.col("_best")))
    ends = lap_rows.groupBy("race_id").agg(F.max(minute).alias("_end"))
    spans = ahead.drop("_best").withColumn("_until", F.lead("_from").over(by_time) - 1)
    last = spans.where(F.col("_until").isNull()).drop("_until").join(ends.withColumnRenamed("_end", "_until"), "race_id")
    spans = spans.where(F.col("_until").isNotNull()).unionByName(last)
    frames = spans.where(F.col("_from") <= F.col("_until")).select(*LAP_KEY, "recorded_at", F.explode(F.sequence("_from", "_until")).alias("_minute"))
    order = Window.partitionBy("race_id", "_minute").orderBy(F.desc("lap"), "recorded_at", "driver_id")
    return frames.select(
        "race_id", F.timestamp_add("MINUTE", F.col("_minute"), start).alias("frame"), "driver_id", F.col("lap").alias("laps"), F.row_number().over(order).alias("place")
    )
