"""Repeats of a lap in later batches, with the Python process and the session in different time zones."""

import datetime as dt
import time

import pytest

from paddock.streaming import live


@pytest.fixture
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_repeats_in_later_batches_add_nothing(spark, scratch, new_york):
    noon = dt.datetime(2024, 5, 1, 12)
    schema = (
        "race_id long, driver_id long, lap int, position int, lap_time string, milliseconds int, "
        "recorded_at timestamp_ntz, received_at timestamp_ntz"
    )
    for batch, seconds in enumerate((1, 30, 60)):
        row = (1, 2, 3, 4, "1:30.000", 90000, noon, noon + dt.timedelta(seconds=seconds))
        live.clean_laps_batch(spark, spark.createDataFrame([row], schema), batch, f"{scratch}/laps")
    assert spark.read.parquet(f"{scratch}/laps").count() == 1
