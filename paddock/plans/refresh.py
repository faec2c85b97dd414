"""A stored race report that is brought up to date delivery by delivery.

    <path>/deliveries/<n>/<table>    the rows of each delivery, as they came
    <path>/report/<n>/<analysis>     rows of the races that delivery n touched
    <path>/report/<n>/changed        the races that it changed, with their numbers of rows

Every analysis of the report depends on one race at a time. A refresh therefore builds it anew for the
delivered races only, and a race's current rows are those of the latest refresh that changed them. Rows
of other races are neither read nor written. Folders appear under their number once complete, so a refresh that was
stopped can be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.exports import build_report
from paddock.session import commit_folder, filesystem, path_exists, staging_path

DELIVERED = ("results", "pit_stops", "driver_standings")
_CHANGED = "output string, race_id long, rows_before long, rows_after long"


def _numbers(spark: SparkSession, path: str) -> list[int]:
    if not path_exists(spark, path):
        return []
    fs, folder = filesystem(spark, path)
    return sorted(int(name) for s in fs.listStatus(folder) if (name := s.getPath().getName()).isdigit())


def _commit(spark: SparkSession, staging: str, path: str) -> str:
    final = f"{path}/{max(_numbers(spark, path), default=0) + 1}"
    if not commit_folder(spark, staging, final):
        raise FileExistsError(f"{final} was written by another refresh meanwhile; this one is in {staging}")
    return final


def stored_report(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """The current rows of one analysis, or None before the first refresh."""
    path = f"{path.rstrip('/')}/report"
    numbers = _numbers(spark, path)
    if not numbers:
        return None
    changed = [spark.read.schema(_CHANGED).parquet(f"{path}/{n}/changed").where(F.col("output") == name).select("race_id", F.lit(n).alias("_n")) for n in numbers]
    latest = reduce(DataFrame.unionByName, changed).groupBy("race_id").agg(F.max("_n").alias("_n"))
    rows = [spark.read.parquet(f"{path}/{n}/{name}").withColumn("_n", F.lit(n)) for n in numbers]
    stored = reduce(DataFrame.unionByName, rows)
    return stored.join(latest, ["race_id", "_n"], "left_semi").drop("_n")


def refresh_report(spark: SparkSession, path: str, delivery: dict[str, DataFrame], drivers: DataFrame, races: DataFrame) -> DataFrame:
    """Take in a delivery and update the stored report at ``path``.

    ``delivery`` holds new rows of ``DELIVERED`` tables: of races not seen before, amended results, or rows that came before,
    which change nothing. ``drivers`` and ``races`` are the whole tables as they are now; they count for the races
    that are delivered. Returns a row for each analysis and race whose rows changed: ``output``, ``race_id``,
    ``rows_before`` and ``rows_after``.
    """
    path = path.rstrip("/")
    staging = staging_path(f"{path}/deliveries")
    for table in DELIVERED:
        delivery[table].write.parquet(f"{staging}/{table}")
    arrived = _commit(spark, staging, f"{path}/deliveries")
    touched = reduce(DataFrame.union, [spark.read.parquet(f"{arrived}/{t}").select("race_id") for t in DELIVERED]).distinct()

    tables = {"drivers": drivers, "races": races}
    for table in DELIVERED:
        seen = [spark.read.parquet(f"{path}/deliveries/{n}/{table}") for n in _numbers(spark, f"{path}/deliveries")]
        tables[table] = reduce(DataFrame.unionByName, seen).join(touched, "race_id", "left_semi")
    tables["races"] = races.join(touched, "race_id", "left_semi")

    staging, changes = staging_path(f"{path}/report"), []
    for name, rows in build_report(tables).items():
        rows.write.parquet(f"{staging}/{name}")
        after = _races(spark.read.parquet(f"{staging}/{name}"), "after")
        stored = stored_report(spark, path, name)
        before = _races((stored.join(touched, "race_id", "left_semi") if stored is not None else rows.limit(0)), "before")
        both = before.join(after, "race_id", "full").where(~F.col("_before").eqNullSafe(F.col("_after")))
        changes.append(both.select(F.lit(name).alias("output"), "race_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rows_before", "rows_after")]))
    reduce(DataFrame.unionByName, changes).write.parquet(f"{staging}/changed")
    return spark.read.schema(_CHANGED).parquet(f"{_commit(spark, staging, f'{path}/report')}/changed")


def _races(rows: DataFrame, side: str) -> DataFrame:
    """The number of rows of each race, and a sum over their hashes that tells whether they are the same."""
    content = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))
    return rows.groupBy("race_id").agg(F.count(F.lit(1)).alias(f"rows_{side}"), content.alias(f"_{side}"))
