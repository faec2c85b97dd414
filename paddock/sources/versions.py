"""Keyed tables kept as numbered, complete versions under one folder.

Each merge writes the whole new table to a staging folder and moves it to
``<path>/v<number>`` once complete, so readers only ever see a finished
version and a failed merge leaves the previous one in place. Earlier
versions are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.session import filesystem, path_exists, rename_path


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions under ``path``, ascending."""
    if not path_exists(spark, path):
        return []
    fs, p = filesystem(spark, path)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if path_exists(spark, f"{path.rstrip('/')}/{name}/_SUCCESS"):
                out.append(int(name[1:]))
    return sorted(out)


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The latest complete version, or None for a new table."""
    found = versions(spark, path)
    if not found:
        return None
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/v{found[-1]:06d}")


def write_next(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write ``df`` as the next version and return its folder.

    ``partition_by`` names a column whose values get a folder each, so that one of them can be
    read alone; Spark evens out the files, however unequal the folders are.
    """
    found = versions(spark, path)
    number = (found[-1] + 1) if found else 1
    base = path.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex}"
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(staging)
    else:
        df.write.parquet(staging)
    final = f"{base}/v{number:06d}"
    rename_path(spark, staging, final)
    return final
