"""The command line runs jobs and the report against a base folder."""

import os

from paddock.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "age_extremes" in listed and listed == job_names()


def test_query_and_report(spark, scratch, capsys):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch, "ages")
    assert main(["query", "driver_age_bases", base, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(base, "drivers.parquet")).count()
    assert main(["report", base, os.path.join(scratch, "report")]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in lines][-6:] == [
        "avg_pit_stop", "pit_stop_by_finish", "with_driver_codes", "age_extremes", "win_extremes", "age_range_by_race"
    ]


def test_live_views_from_the_command_line(spark, scratch):
    import shutil

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    shutil.copy(os.path.join(base, "lap_times.parquet"), feed)
    clean = os.path.join(scratch, "clean")
    assert main(["live", "clean", feed, clean, "--available-now"]) == 0
    order = os.path.join(scratch, "order")
    assert main(["live", "order", os.path.join(clean, "table"), order, "--available-now"]) == 0
    from paddock.streaming import live

    cars = live.read_laps(spark, os.path.join(clean, "table")).select("race_id", "driver_id").distinct().count()
    assert live.read_keyed(spark, os.path.join(order, "table"), ["race_id", "driver_id"]).count() == cars
    screen = os.path.join(scratch, "screen")
    pits = os.path.join(base, "pit_stops.parquet")
    assert main(["live", "screen", os.path.join(clean, "table"), screen, "--pits", pits, "--available-now"]) == 0
    assert live.read_keyed(spark, os.path.join(screen, "table"), ["race_id", "driver_id"]).where("last_lap IS NOT NULL").count() == cars
