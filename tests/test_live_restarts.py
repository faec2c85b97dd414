"""A live job called again with its folder takes in the files that arrived since."""

import datetime as dt

import pytest

from paddock import jobs
from paddock.sources.schemas import LAP_TIMES

START = dt.datetime(2024, 5, 1, 12)


def _add_laps(spark, base, laps):
    """Made-up laps of one car, ninety seconds each, received a second after they end."""
    rows = []
    for lap in laps:
        at = START + dt.timedelta(seconds=90 * lap)
        rows.append((1, 2, lap, 1, None, 90000 - lap, at, at + dt.timedelta(seconds=1)))
    spark.createDataFrame(rows, LAP_TIMES).coalesce(1).write.mode("append").parquet(f"{base}/lap_times.parquet")


@pytest.mark.parametrize(
    "job", [jobs.live_lap_dedup, jobs.live_race_order, jobs.live_fastest_lap, jobs.lap_count_windows, jobs.car_stoppage_sessions]
)
def test_goes_on_where_it_ended(spark, scratch, job):
    _add_laps(spark, scratch, range(1, 21))
    job(spark, scratch, f"{scratch}/run").collect()
    _add_laps(spark, scratch, range(20, 41))  # lap 20 is sent again
    again = job(spark, scratch, f"{scratch}/run").collect()
    assert sorted(again) == sorted(job(spark, scratch).collect())
