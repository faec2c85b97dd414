"""Searches that send their queries out a bounded block at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paddock.session import fresh_path, use_checkpoint_dir


def search_in_blocks(queries: DataFrame, key: str, block_rows: int, search: Callable[[list[Row]], DataFrame]) -> DataFrame:
    """All results of ``search``, which gets about ``block_rows`` rows of ``queries`` at a time.

    The results of a block are written before the next one starts, so neither the driver's
    memory nor the final plan grows with the number of queries. Rows of one ``key`` share a block.
    """
    spark = queries.sparkSession
    use_checkpoint_dir(spark)
    n_blocks = max(1, -(-queries.count() // block_rows))
    if n_blocks == 1:
        return search(queries.collect())
    block = F.pmod(F.xxhash64(key), F.lit(n_blocks))
    blocked = queries.withColumn("_block", block).checkpoint()
    folder = fresh_path(spark, "search")
    for number in range(n_blocks):
        search(blocked.where(F.col("_block") == number).drop("_block").collect()).write.parquet(f"{folder}/block={number}")
    return spark.read.parquet(folder).drop("block")
