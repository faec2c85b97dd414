"""Live timing: a cleaned lap feed and the running views built on it.

The feed arrives in received_at order. A message is late when it arrives
more than ten minutes after the car crossed the line; late messages go to
a quarantine table and are otherwise ignored.

Layout of a live pipeline:

    lap_times stream --(clean_laps)--> laps table (append-only, one row per lap)
    laps table stream --> running order, fastest lap   (update, keyed log)
    laps table and pit stop streams --> timing screen  (update, keyed log)
                      --> lap-count windows, sessions   (append, watermark)

Every query writes with a checkpoint, so a stopped query restarted on the
same checkpoint neither loses nor repeats output. Keyed results are written
as one folder per micro-batch, committed once (a replayed batch adds
nothing); the current value of a key is its row from the latest batch
(``read_keyed``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.times import duration_seconds, exact_mean, lap_time_ms, micros_between
from paddock.sources.schemas import LAP_TIMES, PIT_STOPS

CAR = ("race_id", "driver_id")
LAP_KEY = ("race_id", "driver_id", "lap")
LATE_AFTER_US = 10 * 60 * 1_000_000
WATERMARK_DELAY = "10 minutes"
WINDOW = "10 minutes"
# Laps exactly five minutes apart share a session; one microsecond more splits it.
SESSION_GAP = "5 minutes"
LAP_COLUMNS = ("race_id", "driver_id", "lap", "position", "lap_ms", "recorded_at", "received_at")


# Time helpers --------------------------------------------------------------
def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def event_time(ntz: Column) -> Column:
    """A wall-clock timestamp as an instant, reading it as UTC; watermarks
    and windows need instants, and UTC keeps windows on the wall clock."""
    return F.timestamp_micros(micros_between(_epoch_ntz(), ntz))


def wall_clock(ts: Column) -> Column:
    """An instant back as a wall-clock timestamp (inverse of ``event_time``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def delay_us(df: DataFrame) -> Column:
    return micros_between(F.col("recorded_at"), F.col("received_at"))


# Queries -------------------------------------------------------------------
def late_messages(feed: DataFrame) -> DataFrame:
    """Every late message, repeats included, with its delay in milliseconds."""
    late = feed.where(delay_us(feed) > LATE_AFTER_US)
    return late.select(
        *LAP_KEY, "recorded_at", "received_at", F.floor(delay_us(late) / 1000).cast("bigint").alias("delay_ms")
    )


def on_time(feed: DataFrame) -> DataFrame:
    return feed.where(delay_us(feed) <= LATE_AFTER_US).select(
        *LAP_KEY,
        "position",
        F.coalesce(F.col("milliseconds"), lap_time_ms(F.col("lap_time"))).alias("lap_ms"),
        "recorded_at",
        "received_at",
    )


def first_copies(batch: DataFrame) -> DataFrame:
    """The earliest-received row of each lap within one batch of on-time rows."""
    w = Window.partitionBy(*LAP_KEY).orderBy("received_at", "recorded_at", "position", "lap_ms")
    return batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*LAP_COLUMNS)


def clean_laps_batch(spark: SparkSession, batch: DataFrame, batch_id: int, laps_path: str) -> None:
    """Append the laps first seen in this micro-batch to the laps table.

    A lap already written by an earlier batch is skipped. Since the feed is
    in received_at order and an on-time copy arrives within ten minutes of
    the lap, only laps recorded from ten minutes before this batch's first
    arrival can repeat, so the lookup reads that recent slice. The batch is
    written to a staging folder and moved to its own folder when complete; a
    batch replayed after a failure finds its folder there and writes nothing.
    """
    from paddock.session import path_exists

    target = f"{laps_path}/batch={batch_id}"
    if path_exists(spark, target):
        return
    rows = on_time(batch)
    earlier = _existing_batches(spark, laps_path, below=batch_id)
    if earlier is None:
        _commit_batch(spark, first_copies(rows), target, f"{laps_path}_staging")
        return
    # The batch is read twice (its first arrival, then its laps), so it is
    # kept for the length of this call.
    rows = rows.persist()
    try:
        # As text: a Python datetime would be read back in this process's time zone.
        start = rows.agg(F.min("received_at").cast("string")).first()[0]
        if start is None:
            return
        horizon = F.lit(start).cast("timestamp_ntz") - F.expr("INTERVAL 10 MINUTES")
        seen = earlier.where(F.col("recorded_at") >= horizon).select(*LAP_KEY)
        fresh = first_copies(rows).join(seen, list(LAP_KEY), "left_anti")
        _commit_batch(spark, fresh, target, f"{laps_path}_staging")
    finally:
        rows.unpersist()


def _commit_batch(spark: SparkSession, df: DataFrame, target: str, staging_root: str) -> None:
    """Write one micro-batch's rows to ``target`` exactly once.

    Rows go to a staging folder outside the table and are moved into place
    when complete, so readers and downstream streams never see a partial
    batch, and a replayed batch whose folder exists adds nothing.
    """
    import uuid

    from paddock.session import commit_folder

    staging = f"{staging_root}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    commit_folder(spark, staging, target, replace=False)


def _existing_batches(spark: SparkSession, path: str, below: int) -> DataFrame | None:
    from paddock.session import path_exists

    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return df.where(F.col("batch") < below)


def running_order(laps: DataFrame) -> DataFrame:
    """Each car's latest completed lap, with its place and time."""
    agg = laps.groupBy(*CAR).agg(F.max(F.struct("lap", "position", "recorded_at")).alias("_l"))
    return agg.select(*CAR, F.col("_l.lap").alias("last_lap"), "_l.position", "_l.recorded_at")


def fastest_lap(laps: DataFrame) -> DataFrame:
    """Each race's fastest lap so far; ties to the lowest driver_id, then lap."""
    timed = laps.where(F.col("lap_ms").isNotNull())
    agg = timed.groupBy("race_id").agg(F.min(F.struct("lap_ms", "driver_id", "lap")).alias("_b"))
    return agg.select("race_id", "_b.driver_id", "_b.lap", "_b.lap_ms")


def _with_event_time(laps: DataFrame, streaming: bool) -> DataFrame:
    df = laps.withColumn("_t", event_time(F.col("recorded_at")))
    return df.withWatermark("_t", WATERMARK_DELAY) if streaming else df


def lap_count_windows(laps: DataFrame, streaming: bool = True) -> DataFrame:
    """Laps per race in fixed ten-minute windows of track time."""
    df = _with_event_time(laps, streaming)
    agg = df.groupBy("race_id", F.window("_t", WINDOW).alias("_w")).agg(F.count(F.lit(1)).alias("laps"))
    return agg.select(
        "race_id", wall_clock(F.col("_w.start")).alias("window_start"), wall_clock(F.col("_w.end")).alias("window_end"), "laps"
    )


def stoppage_sessions(laps: DataFrame, streaming: bool = True) -> DataFrame:
    """Each car's running split where laps are more than five minutes apart."""
    df = _with_event_time(laps, streaming)
    agg = df.groupBy(*CAR, F.session_window("_t", SESSION_GAP).alias("_s")).agg(
        F.min("recorded_at").alias("session_start"),
        F.max("recorded_at").alias("session_end"),
        F.count(F.lit(1)).alias("laps"),
    )
    return agg.select(*CAR, "session_start", "session_end", "laps")


def pit_stop_means(pit_stops: DataFrame) -> DataFrame:
    """Running count of distinct pit stops per race, how many are timed and
    their mean duration."""
    distinct = pit_stops.dropDuplicates()
    s = duration_seconds(F.col("duration"))
    return distinct.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("stops"), F.count(s).alias("timed"), exact_mean(s).alias("mean_duration")
    )


def screen_updates(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """What the timing screen keeps of each car: latest and best lap, and the numbers of its pit stops.

    ``laps`` is the cleaned laps table, ``pit_stops`` the pit stop feed; one state per car takes in both.
    """
    seen = laps.select(*CAR, F.struct("lap", "recorded_at").alias("_lap"), "lap_ms", F.lit(None).cast("int").alias("stop"))
    stopped = pit_stops.select(*CAR, F.lit(None).cast(seen.schema["_lap"].dataType).alias("_lap"), F.lit(None).cast("int").alias("lap_ms"), "stop")
    cars = seen.unionByName(stopped).groupBy(*CAR).agg(F.max("_lap").alias("_last"), F.min("lap_ms").alias("best_ms"), F.collect_set("stop").alias("_stops"))
    return cars.select(*CAR, F.col("_last.lap").alias("last_lap"), F.col("_last.recorded_at").alias("recorded_at"), "best_ms", F.size("_stops").cast("long").alias("stops"))


def timing_screen(cars: DataFrame, drivers: DataFrame) -> DataFrame:
    """The screen from the cars' current rows: places and driver codes added, cars without a lap left out."""
    order = Window.partitionBy("race_id").orderBy(F.desc("last_lap"), "recorded_at", "driver_id")
    placed = cars.where(F.col("last_lap").isNotNull()).withColumn("place", F.row_number().over(order))
    return placed.join(drivers.select("driver_id", "code"), "driver_id", "left").select(*CAR, "place", "code", "last_lap", "best_ms", "stops")


# Running queries -----------------------------------------------------------
def _start(writer, trigger: dict):
    return writer.trigger(**trigger).start()


def _trigger(available_now: bool, once: bool) -> dict:
    if once:
        return {"once": True}
    return {"availableNow": True} if available_now else {"processingTime": "5 seconds"}


def run_append(df: DataFrame, out: str, checkpoint: str, available_now: bool = True, once: bool = False):
    """Append a stream to a Parquet table; exactly once through the checkpoint."""
    writer = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    q = _start(writer, _trigger(available_now, once))
    if available_now or once:
        q.awaitTermination()
    return q


def run_keyed(df: DataFrame, out: str, checkpoint: str, available_now: bool = True, once: bool = False):
    """Write an updating aggregation as a keyed log: one folder per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        from paddock.session import path_exists

        target = f"{out}/batch={batch_id}"
        if not path_exists(batch.sparkSession, target):
            _commit_batch(batch.sparkSession, batch, target, f"{out}_staging")

    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode("update")
    q = _start(writer, _trigger(available_now, once))
    if available_now or once:
        q.awaitTermination()
    return q


def run_clean_laps(spark: SparkSession, feed: DataFrame, laps_path: str, checkpoint: str, available_now: bool = True, once: bool = False):
    """Run the lap-cleaning stream from ``feed`` into the laps table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clean_laps_batch(spark, batch, batch_id, laps_path)

    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    q = _start(writer, _trigger(available_now, once))
    if available_now or once:
        q.awaitTermination()
    return q


def read_keyed(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current rows of a keyed log: per key the row of the latest batch."""
    log = spark.read.parquet(out)
    others = [c for c in log.columns if c not in keys and c != "batch"]
    best = log.groupBy(*keys).agg(F.max(F.struct("batch", *others)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def read_laps(spark: SparkSession, laps_path: str) -> DataFrame:
    return spark.read.parquet(laps_path).select(*LAP_COLUMNS)


def laps_stream(spark: SparkSession, laps_path: str) -> DataFrame:
    """The laps table read as a stream (its batch folders in write order)."""
    schema = spark.read.parquet(laps_path).select(*LAP_COLUMNS).schema
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(laps_path).select(*LAP_COLUMNS)


def closed_and_open(
    spark: SparkSession, emitted: DataFrame, laps: DataFrame, build: Callable[[DataFrame, bool], DataFrame], keys: list[str]
) -> DataFrame:
    """Final windows once the whole feed has arrived.

    An append stream emits a window only after the watermark passes it, so
    at the end of a finite feed the last windows are still open. They are
    complete by then, so they are computed from the laps table and added to
    what the stream emitted.
    """
    pending = build(laps, False).join(emitted.select(*keys), keys, "left_anti")
    return emitted.unionByName(pending)


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """Stream a folder of Parquet files; a single file is streamed from its
    folder with a name filter, since stream sources watch folders."""
    from paddock.session import is_file

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lap-timing feed as a stream of Parquet files."""
    return _file_stream(spark, path, LAP_TIMES, max_files_per_trigger)


def pit_stop_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pit stops as a stream of Parquet files."""
    return _file_stream(spark, path, PIT_STOPS, max_files_per_trigger)
