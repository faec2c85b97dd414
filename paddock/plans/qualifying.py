"""Qualifying lap times and gaps to pole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.times import lap_time_ms


def qualifying_times(qualifying: DataFrame) -> DataFrame:
    """Q1-Q3 times in milliseconds and each driver's best of the session."""
    q = [lap_time_ms(F.col(c)) for c in ("q1", "q2", "q3")]
    return qualifying.select(
        "qualify_id", "race_id", "driver_id",
        q[0].alias("q1_ms"), q[1].alias("q2_ms"), q[2].alias("q3_ms"),
        F.least(*q).alias("best_ms"),
    )


def qualifying_pole_gap(qualifying: DataFrame) -> DataFrame:
    """Each timed driver's gap to the fastest qualifying time of the race."""
    timed = qualifying_times(qualifying).where(F.col("best_ms").isNotNull())
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    timed = timed.withColumn("_pole", pole)
    gap = F.col("best_ms") - F.col("_pole")
    return timed.select(
        "qualify_id", "race_id", "driver_id", "best_ms",
        gap.cast("int").alias("gap_ms"), (F.lit(100.0) * gap / F.col("_pole")).alias("gap_pct"),
    )
