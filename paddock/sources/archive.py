"""The public race archive as CSV files.

The archive names its columns in camel case (``driverId``, ``positionOrder``) and marks
missing values with the text ``\\N``. Here its tables get the names and types that the
analyses use.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.csv import cast_by_name, read_csv_text
from paddock.sources.schemas import TABLES

#: The public archive's names for columns where they differ from ours by more than the case.
PUBLIC_NAMES = {
    ("races", "race_date"): "date",
    ("races", "race_time"): "time",
    ("results", "car_number"): "number",
    ("results", "finish_time"): "time",
    ("pit_stops", "time_of_day"): "time",
    ("driver_standings", "standing_id"): "driverStandingsId",
}
#: Columns that an archive may lack; they are null then.
OPTIONAL = {("races", "series"), ("results", "published_at")}


def archive_names(table: str, column: str) -> list[str]:
    """Headers under which archives keep one of our columns, the likeliest first."""
    camel_case = re.sub(r"_(\w)", lambda m: m[1].upper(), column)
    return [camel_case, *filter(None, [PUBLIC_NAMES.get((table, column))])]


def read_archive_table(spark: SparkSession, folder: str, table: str, multiline: bool = False) -> DataFrame:
    """Read ``<folder>/<table>.csv``, a file or a folder of files, with our column names and types.

    Columns are found by header in every file, whether the archive uses the public names or our own in
    camel case. Other columns are ignored; a missing one is an error. Text stays as written, ``\\N``
    included, since the analyses treat that as missing themselves. Set ``multiline`` if quoted
    values hold line breaks; each file is then read by one task.
    """
    path = f"{folder.rstrip('/')}/{table}.csv"
    text = read_csv_text(spark, path, multiline=multiline)
    columns = []
    for ours in (f.name for f in TABLES[table].fields):
        theirs = next((name for name in archive_names(table, ours) if name in text.columns), None)
        if theirs is None and (table, ours) not in OPTIONAL:
            raise ValueError(f"CSV at {path} has no column {' or '.join(archive_names(table, ours))}")
        columns.append((F.lit(None).cast("string") if theirs is None else F.col(f"`{theirs}`")).alias(ours))
    return cast_by_name(text.select(*columns), TABLES[table], null_values=("\\N", ""))


def read_archive(spark: SparkSession, folder: str, *tables: str, multiline: bool = False) -> dict[str, DataFrame]:
    return {table: read_archive_table(spark, folder, table, multiline) for table in tables}
