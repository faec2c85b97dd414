"""Overtaking on track: how often each car passed another between two laps.

A pass is an inversion between the running order of one lap and that of the next. Pairs of
cars are never listed. Two places ``a < b`` first differ, read as binary numbers, in one bit: there
``a`` has 0 and ``b`` has 1, and all higher bits agree. So each car is sent to one group for
every bit of its place, with the cars that share its higher bits, and running counts in the order of
the lap before find the cars that changed sides. A group's cars are split at one place; a car is
left out where no car that it passed, or that passed it, can be on the other side. A field of n cars
makes n log n rows at most, dealt out by group, so that one lap of a very large field is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.common import CAR, LAP_KEY, pit_laps

_FIELD = ("race_id", "lap")


def consecutive_places(lap_rows: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Each car's place on a lap (``now``) and on the lap before (``before``).

    Laps without a place and pit laps don't count, neither as a lap nor as the lap before.
    """
    on_track = lap_rows.select(*LAP_KEY, "position").where(F.col("position").isNotNull()).join(pit_laps(pit_stops), list(LAP_KEY), "left_anti")
    by_lap = Window.partitionBy(*CAR).orderBy("lap")
    earlier = on_track.select(
        *LAP_KEY, F.col("position").alias("now"), F.lag("position").over(by_lap).alias("before"), F.lag("lap").over(by_lap).alias("_lap")
    )
    return earlier.where(F.col("_lap") == F.col("lap") - 1).drop("_lap")


def on_track_passes(lap_rows: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Passes that each driver made and suffered in each race, on laps without pit stops.

    Car a passes car b on a lap if a's place was the larger one a lap earlier and is the smaller one
    now. Cars that share a place don't pass each other. Every car with a lap has a row.
    """
    pairs = consecutive_places(lap_rows, pit_stops)
    field = Window.partitionBy(*_FIELD).orderBy("before")
    ahead, behind = field.rangeBetween(Window.unboundedPreceding, -1), Window.partitionBy(*_FIELD).orderBy(F.desc("before")).rangeBetween(Window.unboundedPreceding, -1)
    # Most cars keep their order. A car took part in a pass if one that was ahead of it is behind now, or the reverse.
    moved = pairs.withColumns({"_last": F.max("now").over(ahead), "_first": F.min("now").over(behind)})
    moved = moved.where((F.col("_last") > F.col("now")) | (F.col("_first") < F.col("now")))

    bits = moved.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.length(F.bin(F.greatest("now", "_last"))) - 1)))
    sides = bits.withColumn("_split", F.expr("shiftleft(shiftright(now, _bit) | 1, _bit)")).withColumn("_behind", (F.col("now") >= F.col("_split")).cast("int"))
    met = F.when(F.col("_behind") == 0, F.col("_last") >= F.col("_split")).otherwise(F.col("_first") < F.col("_split"))
    sides = sides.where(met).select(*LAP_KEY, "before", "_split", "_behind").repartition(*_FIELD, "_split")
    group = Window.partitionBy(*_FIELD, "_split").orderBy("before")
    overtaken = F.sum("_behind").over(group.rangeBetween(Window.unboundedPreceding, -1))
    not_behind = F.sum(1 - F.col("_behind"))
    overtakers = not_behind.over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - not_behind.over(group.rangeBetween(Window.unboundedPreceding, 0))
    counted = sides.select(
        *CAR,
        F.when(F.col("_behind") == 0, overtaken).alias("_made"),
        F.when(F.col("_behind") == 1, overtakers).alias("_suffered"),
    )
    totals = counted.groupBy(*CAR).agg(F.sum("_made").alias("passes_made"), F.sum("_suffered").alias("passes_suffered"))
    return lap_rows.select(*CAR).distinct().join(totals, list(CAR), "left").fillna(0, ["passes_made", "passes_suffered"])
