"""Data quality: typing raw text, quarantining bad rows, audits of repeats
and dangling references, and keyed merges of revised batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.names import name_key
from paddock.functions.times import duration_seconds, duration_status

# Child column -> parent table and key, for every reference in the archive.
REFERENCES = (
    ("results", "race_id", "races", "race_id"),
    ("results", "driver_id", "drivers", "driver_id"),
    ("results", "constructor_id", "constructors", "constructor_id"),
    ("results", "status_id", "result_status", "status_id"),
    ("pit_stops", "race_id", "races", "race_id"),
    ("pit_stops", "driver_id", "drivers", "driver_id"),
    ("lap_times", "race_id", "races", "race_id"),
    ("lap_times", "driver_id", "drivers", "driver_id"),
    ("driver_standings", "race_id", "races", "race_id"),
    ("driver_standings", "driver_id", "drivers", "driver_id"),
    ("qualifying", "race_id", "races", "race_id"),
    ("qualifying", "driver_id", "drivers", "driver_id"),
    ("qualifying", "constructor_id", "constructors", "constructor_id"),
    ("races", "circuit_id", "circuits", "circuit_id"),
)


def pit_stop_typing(pit_stops: DataFrame) -> DataFrame:
    """Every pit stop row with its duration as exact seconds and a status."""
    return pit_stops.select(
        "race_id", "driver_id", "stop", "lap", "duration",
        duration_seconds(F.col("duration")).try_cast("decimal(9,3)").alias("duration_s"),
        duration_status(F.col("duration")).alias("status"),
    )


def orphan_reference_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every referenced id missing from its parent table, with the number of
    referring rows (repeats included)."""
    parts = []
    for child, col, parent, key in REFERENCES:
        # Counted first: an id with very many rows is one row in the join.
        ids = tables[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_id")).agg(F.count(F.lit(1)).alias("rows"))
        keys = tables[parent].select(F.col(key).alias("missing_id"))
        missing = ids.join(keys, "missing_id", "left_anti")
        parts.append(missing.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "missing_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(df: DataFrame) -> DataFrame:
    """rows and distinct_rows of a table; nulls compare equal, text exactly.

    One aggregation over all columns, combined partially before the shuffle,
    so a row repeated many times costs one row of shuffle per partition.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def duplicate_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        row_counts(df).select(F.lit(name).alias("table_name"), "rows", "distinct_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def driver_name_duplicates(drivers: DataFrame) -> DataFrame:
    """Pairs of driver ids with the same birth date and the same folded names."""
    keyed = drivers.where(F.col("dob").isNotNull()).select(
        "driver_id", "dob",
        name_key(F.col("forename")).alias("forename_key"),
        name_key(F.col("surname")).alias("surname_key"),
    )
    keys = ["dob", "forename_key", "surname_key"]
    a = keyed.select(F.col("driver_id").alias("driver_id_a"), *keys)
    b = keyed.select(F.col("driver_id").alias("driver_id_b"), *keys)
    pairs = a.join(b, keys).where(F.col("driver_id_a") < F.col("driver_id_b"))
    return pairs.select("driver_id_a", "driver_id_b", *keys)


COPIES_PER_BLOCK = 10_000


def _split_repeats(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one copy of each distinct row, the extra copies).

    The copies are counted with a partial aggregation and regenerated from
    the count in blocks, which are dealt out before they are expanded, so the
    copies of one row are spread over many tasks.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    unique = counted.drop("_n")
    blocks = counted.where(F.col("_n") > 1).select(
        *df.columns, "_n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n") - 1, F.lit(COPIES_PER_BLOCK).cast("long"))).alias("_from")
    )
    size = F.least(F.lit(COPIES_PER_BLOCK).cast("long"), F.col("_n") - F.col("_from"))
    extra = blocks.repartition(*df.columns, "_from").select(
        *df.columns, F.explode(F.array_repeat(F.lit(1), size.cast("int"))).alias("_copy")
    ).drop("_copy")
    return unique, extra


INGEST_CHECKS = {
    "pit_stops": ("race", "driver", "value"),
    "results": ("race", "driver"),
    "driver_standings": ("race", "driver"),
    "drivers": (),
    "races": (),
}


def validated(table: DataFrame, checks: tuple[str, ...], races: DataFrame, drivers: DataFrame) -> DataFrame:
    """The rows of ``table`` with an ``outcome``: 'accepted' or the first reason to reject them.

    Reasons in order: 'repeat', 'unknown_race', 'unknown_driver', 'bad_value' (a pit stop duration that is
    present but malformed). ``checks`` names those that apply besides 'repeat'.
    """
    rows, extra = _split_repeats(table)
    outcome = F.when(F.lit(False), F.lit(""))
    for check, parent in (("race", races), ("driver", drivers)):
        if check in checks:
            known = parent.select(f"{check}_id").distinct().withColumn(f"_{check}", F.lit(True))
            rows = rows.join(known, f"{check}_id", "left")
            outcome = outcome.when(F.col(f"_{check}").isNull(), f"unknown_{check}")
    if "value" in checks:
        outcome = outcome.when(duration_status(F.col("duration")) == "malformed", "bad_value")
    rows = rows.select(*table.columns, outcome.otherwise("accepted").alias("outcome"))
    return rows.unionByName(extra.withColumn("outcome", F.lit("repeat")))


def ingest_tables(spark: SparkSession, tables: dict[str, DataFrame], out_path: str) -> DataFrame:
    """Validate the report tables, write accepted and quarantined rows, and
    count them per table and outcome.

    Each table is written once to ``<out>/<table>``, partitioned by
    ``outcome``: ``outcome=accepted`` holds the accepted rows with their
    typed columns, the other partitions the quarantined rows by reason. A
    rerun replaces the folder (the earlier one is moved aside, not
    deleted). The counts are read back from what was written; a table without rows has none.
    """
    from paddock.session import commit_folder, staging_path

    counts = []
    for name, checks in INGEST_CHECKS.items():
        target = f"{out_path}/{name}"
        rows = validated(tables[name], checks, tables["races"], tables["drivers"])
        staging = staging_path(target)
        rows.write.mode("errorifexists").partitionBy("outcome").parquet(staging)
        commit_folder(spark, staging, target, replace=True)
        written = spark.read.schema(rows.schema).parquet(target)
        counts.append(written.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "outcome", "rows"))
    return reduce(DataFrame.unionByName, counts)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``batch`` into a table keyed by ``key``, keeping the row with
    the greatest ``version`` per key.

    The winner is the largest (version, other columns) struct, so the result
    does not depend on the order batches arrive in, and applying a batch
    twice changes nothing. An older revision never replaces a newer one.
    """
    rows = batch if current is None else current.unionByName(batch)
    others = [c for c in rows.columns if c not in (key, version)]
    best = rows.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_r"))
    return best.select(*[F.col(key) if c == key else F.col(f"_r.{c}").alias(c) for c in batch.columns])


def merge_standings(current: DataFrame | None, batch: DataFrame, drivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert standings keyed by standing_id; rows naming unknown drivers are
    returned separately as the quarantine. Idempotent."""
    known = batch.join(drivers.select("driver_id"), "driver_id", "left_semi")
    unknown = batch.join(drivers.select("driver_id"), "driver_id", "left_anti").distinct()
    rows = known if current is None else current.unionByName(known)
    others = [c for c in rows.columns if c != "standing_id"]
    best = rows.groupBy("standing_id").agg(F.max(F.struct(*others)).alias("_r"))
    table = best.select(*[F.col(c) if c == "standing_id" else F.col(f"_r.{c}").alias(c) for c in batch.columns])
    return table, unknown
