"""Writing results out: the six-part race report as CSV folders, the
current results in one total order, and CSV round trips of any table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.plans import report
from paddock.plans.common import current_results
from paddock.session import commit_folder, filesystem, path_exists, staging_path
from paddock.sources.csv import read_csv_text, read_csv_typed, write_csv

REPORT_OUTPUTS = (
    "avg_pit_stop",
    "pit_stop_by_finish",
    "with_driver_codes",
    "age_extremes",
    "win_extremes",
    "age_range_by_race",
)


def build_report(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six report analyses in their default mode."""
    pit, res, drv, rac, st = (tables[n] for n in ("pit_stops", "results", "drivers", "races", "driver_standings"))
    by_finish = report.pit_stop_by_finish(res, pit)
    return {
        "avg_pit_stop": report.avg_pit_stop(pit),
        "pit_stop_by_finish": by_finish,
        "with_driver_codes": report.with_driver_codes(by_finish, drv),
        "age_extremes": report.age_extremes(res, drv, rac),
        "win_extremes": report.win_extremes(st, drv),
        "age_range_by_race": report.age_range_by_race(res, drv, rac),
    }


def _input_version(spark: SparkSession, tables: dict[str, DataFrame]) -> str:
    """A hash of the files that ``tables`` are read from, and of the plans over them."""
    seen = []
    for name in sorted(tables):
        files = tables[name].inputFiles()
        if files:  # Spark lists them with their sizes and times; it doesn't open them
            found = spark.read.format("binaryFile").load(files).select(F.xxhash64("path", "length", "modificationTime").alias("_h"))
            seen.append(f"{name} {len(files)} {found.agg(F.sum(F.col('_h').cast('decimal(38,0)'))).first()[0]}")
        else:
            seen.append(f"{name} {tables[name].semanticHash()}")
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()[:16]


def export_report(
    spark: SparkSession, tables: dict[str, DataFrame], base: str, overwrite: bool = False
) -> DataFrame:
    """Write each report result as a headered CSV folder ``<base>/<name>``.

    Each result is written to a staging folder and moved into place once
    complete, so a folder under its final name always holds one whole copy. It names the input that
    it was built from in an empty file ``_input-<version>``. A run stopped part-way and started again on the same input
    keeps the folders that are already complete and writes the rest, with ``overwrite`` too. A folder that holds a
    result of other input, or no complete export, is refused before anything is written, unless ``overwrite`` is set;
    then it is moved aside.

    Returns one row per result with its name and its row count as read back
    from the written files.
    """
    results = build_report(tables)
    mark = f"_input-{_input_version(spark, tables)}"
    folders = {name: f"{base.rstrip('/')}/{name}" for name in REPORT_OUTPUTS}
    ready = {name for name, final in folders.items() if path_exists(spark, f"{final}/_SUCCESS") and path_exists(spark, f"{final}/{mark}")}
    other = [final for name, final in folders.items() if name not in ready and path_exists(spark, final)]
    if other and not overwrite:
        raise FileExistsError(f"{', '.join(other)}: not a complete export of this input; pass overwrite=True")
    counts = []
    for name, final in folders.items():
        if name not in ready:
            staging = staging_path(final)
            write_csv(results[name], staging)
            fs, marked = filesystem(spark, f"{staging}/{mark}")
            fs.create(marked).close()
            commit_folder(spark, staging, final, replace=overwrite)
        counts.append(
            read_csv_text(spark, final).groupBy().agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("output"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def sorted_current_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """Current results in one total order: race day (unknown races last),
    race, finishing order, result."""
    cur = current_results(results).join(races.select("race_id", "race_date"), "race_id", "left")
    return cur.select("race_date", "race_id", "position_order", "result_id", "driver_id", "points").orderBy(
        F.col("race_date").asc_nulls_last(), "race_id", "position_order", "result_id"
    )


def export_sorted_results(spark: SparkSession, results: DataFrame, races: DataFrame, path: str) -> DataFrame:
    """Write the sorted current results as Parquet files whose name order is
    the row order, and return them read back in that order.

    Spark range-partitions the sort, and partition i is written as part
    file i, so reading the files by name gives the rows in order.
    """
    ordered = sorted_current_results(results, races)
    ordered.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    return back.orderBy(F.col("race_date").asc_nulls_last(), "race_id", "position_order", "result_id")


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType, overwrite: bool = False) -> DataFrame:
    """Write ``df`` as headered CSV at ``path`` and read it back with ``schema``."""
    write_csv(df, path, overwrite=overwrite)
    return read_csv_typed(spark, path, schema)
