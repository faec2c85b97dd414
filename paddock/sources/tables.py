"""Readers for the race-archive tables.

Tables live as one Parquet file or folder per table under a base path,
named ``<table>.parquet``. Each reader applies the declared schema by column
name, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema, columns matched by name."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name in names}
