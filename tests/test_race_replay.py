"""Race replays of very large fields."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.plans.laps import race_replay


@pytest.fixture
def no_small_tables(spark):
    """Plans as for large tables: none is small enough to broadcast, and tasks aren't merged."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_replay_of_one_race_is_shared_by_tasks(spark, no_small_tables):
    start = dt.datetime(2020, 5, 3, 14)
    rows = [(1, car, lap, start + dt.timedelta(seconds=90 * lap + car)) for car in range(40) for lap in range(1, 6)]
    got = race_replay(spark.createDataFrame(rows, "race_id long, driver_id long, lap int, recorded_at timestamp_ntz")).withColumn("task", F.spark_partition_id())
    frames = got.toPandas()
    assert frames.groupby("frame").size().iloc[-1] == 40 and frames.groupby("frame").task.nunique().max() == 1
    assert frames.task.nunique() > 1
