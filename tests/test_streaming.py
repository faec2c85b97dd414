"""Live timing streams: final results and restarts from a checkpoint.

The test splits the timing feed into files in arrival order and feeds them
to the stream in two steps, as a feed folder grows; the second run resumes
from the first run's checkpoint.
"""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from paddock.streaming import live
from tests.oracle import assert_same, duckdb_result
from paddock.plans import reference_sql


def _split_feed(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src).sort_by("received_at")
    n = table.num_rows
    files = []
    for i in range(parts):
        f = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), f)
        files.append(f)
    return files


@pytest.fixture
def feed_parts(scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    return base, _split_feed(os.path.join(base, "lap_times.parquet"), staged, 3)


def test_quarantine_restart_has_no_repeats(spark, scratch, feed_parts):
    base, parts = feed_parts
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    out, ckpt = os.path.join(scratch, "q"), os.path.join(scratch, "ckpt")
    shutil.copy(parts[0], feed_dir)
    live.run_append(live.late_messages(live.feed_stream(spark, feed_dir, 1)), out, ckpt)
    for p in parts[1:]:
        shutil.copy(p, feed_dir)
    live.run_append(live.late_messages(live.feed_stream(spark, feed_dir, 1)), out, ckpt)
    want = duckdb_result(base, reference_sql("late_lap_quarantine"))
    assert_same(spark.read.parquet(out).toPandas(), want)


def test_pit_stop_means_update(spark, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    table = pq.read_table(os.path.join(base, "pit_stops.parquet"))
    feed_dir = os.path.join(scratch, "pits")
    os.makedirs(feed_dir)
    half = table.num_rows // 2
    out, ckpt = os.path.join(scratch, "means"), os.path.join(scratch, "ckpt")
    for i, part in enumerate([table.slice(0, half), table.slice(half)]):
        pq.write_table(part, os.path.join(feed_dir, f"part-{i}.parquet"))
        live.run_keyed(live.pit_stop_means(live.pit_stop_stream(spark, feed_dir)), out, ckpt)
    got = live.read_keyed(spark, out, ["race_id"])
    assert_same(got.toPandas(), duckdb_result(base, reference_sql("live_pit_stop_mean")))


@pytest.mark.parametrize("parts", [1, 4])
def test_timing_screen_however_the_feeds_are_cut(spark, scratch, parts):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feeds = {}
    for table in ("lap_times", "pit_stops"):
        staged, feeds[table] = os.path.join(scratch, f"staged-{table}"), os.path.join(scratch, table)
        os.makedirs(staged)
        os.makedirs(feeds[table])
        rows = pq.read_table(os.path.join(base, f"{table}.parquet"))
        rows = rows.sort_by("received_at") if table == "lap_times" else rows
        for i in range(parts):
            at = i * rows.num_rows // parts
            pq.write_table(rows.slice(at, (i + 1) * rows.num_rows // parts - at), os.path.join(staged, f"{i}.parquet"))
    laps, screen, seen = os.path.join(scratch, "laps"), os.path.join(scratch, "screen"), []
    for i in range(parts):
        for table, feed in feeds.items():
            shutil.copy(os.path.join(scratch, f"staged-{table}", f"{i}.parquet"), feed)
        # Each round starts the streams anew on their checkpoints.
        live.run_clean_laps(spark, live.feed_stream(spark, feeds["lap_times"]), laps, os.path.join(scratch, "c-laps"))
        updates = live.screen_updates(live.laps_stream(spark, laps), live.pit_stop_stream(spark, feeds["pit_stops"]))
        live.run_keyed(updates, screen, os.path.join(scratch, "c-screen"))
        cars = live.read_keyed(spark, screen, list(live.CAR))
        seen.append(live.timing_screen(cars, spark.read.parquet(os.path.join(base, "drivers.parquet"))).toPandas())
    assert all(len(a) < len(b) for a, b in zip(seen, seen[1:]))
    lap_rows = live.first_copies(live.on_time(spark.read.parquet(os.path.join(base, "lap_times.parquet")))).toPandas()
    stops = pq.read_table(os.path.join(base, "pit_stops.parquet")).to_pandas().groupby(["race_id", "driver_id"])["stop"].nunique()
    got = seen[-1].set_index(["race_id", "driver_id"])
    cars = lap_rows.groupby(["race_id", "driver_id"])
    assert got["last_lap"].to_dict() == cars["lap"].max().to_dict()
    assert got["best_ms"].dropna().astype(int).to_dict() == cars["lap_ms"].min().dropna().astype(int).to_dict()
    assert got["stops"].to_dict() == {car: stops.get(car, 0) for car in got.index}
    last = lap_rows.sort_values("lap").groupby(["race_id", "driver_id"]).tail(1).sort_values(["race_id", "lap", "recorded_at", "driver_id"], ascending=[True, False, True, True])
    last["place"] = last.groupby("race_id").cumcount() + 1
    assert got["place"].to_dict() == last.set_index(["race_id", "driver_id"])["place"].to_dict()
