"""The leading rows of every table and analysis of the race report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.core import preview_top_n
from paddock.plans.exports import REPORT_OUTPUTS, build_report
from paddock.sources.schemas import REPORT_TABLES

PREVIEWED = (*REPORT_TABLES, *REPORT_OUTPUTS)
# An analysis that has an order of its own keeps it; all else is sorted by its columns.
OWN_ORDER = {"pit_stop_by_finish": ("race_id", "position_order", "driver_id", "result_id")}


def preview(tables: dict[str, DataFrame], name: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a report table or analysis, the same for the same data.

    Each row has the ``output``'s name, its ``place`` from 1, its ``race_id`` and ``driver_id`` where it has
    such columns, and all values as text in ``cells``. Nulls sort first, and repeated rows each take a place.
    """
    df = tables[name] if name in tables else build_report(tables)[name]
    order = [F.col(c).asc_nulls_first() for c in OWN_ORDER.get(name, df.columns)]
    top = preview_top_n(df, order, n, rank_name="_place")
    ids = [F.col(c) if c in df.columns else F.lit(None).cast("long").alias(c) for c in ("race_id", "driver_id")]
    return top.select(F.lit(name).alias("output"), F.col("_place").alias("place"), *ids, F.array(*[F.col(c).cast("string") for c in df.columns]).alias("cells"))


def result_previews(tables: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """:func:`preview` of everything in ``PREVIEWED``."""
    return reduce(DataFrame.unionByName, [preview(tables, name, n) for name in PREVIEWED])
