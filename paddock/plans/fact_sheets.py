"""Race fact sheets: one self-contained document per race."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.common import CAR, current_results

ENTRY = ("result_id", "driver_id", "driver", "team", "grid", "position", "laps", "points", "finish_time", "status", "stops")


def race_fact_sheets(tables: dict[str, DataFrame]) -> DataFrame:
    """Each race with its circuit and, in ``entries``, its whole classification in finishing order.

    Names are copied unchanged. An unknown id gives a null name and never removes a race or an entry.
    """
    names = {
        "driver_id": tables["drivers"].select("driver_id", F.concat_ws(" ", "forename", "surname").alias("driver")),
        "constructor_id": tables["constructors"].select("constructor_id", F.col("name").alias("team")),
        "status_id": tables["result_status"].select("status_id", "status"),
    }
    entries = current_results(tables["results"])
    for key, named in names.items():
        entries = entries.join(named, key, "left")
    stops = tables["pit_stops"].groupBy(*CAR).agg(F.countDistinct("stop").alias("stops"))
    entries = entries.join(stops, list(CAR), "left").fillna(0, ["stops"])
    # Structs sort by their fields in order, here by finishing order and result.
    listed = entries.groupBy("race_id").agg(F.sort_array(F.collect_list(F.struct("position_order", *ENTRY))).alias("_entries"))
    sheet = F.transform("_entries", lambda e: F.struct(*[e[c].alias(c) for c in ENTRY]))
    circuits = tables["circuits"].select("circuit_id", F.col("name").alias("circuit"))
    races = tables["races"].join(circuits, "circuit_id", "left").join(listed, "race_id", "left")
    return races.select("race_id", "year", "name", "race_date", "circuit", F.coalesce(sheet, F.array().cast(races.select(sheet).schema[0].dataType)).alias("entries"))
