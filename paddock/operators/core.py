"""Generic operators over DataFrames.

Where an operator is a single Spark call (select, withColumns, drop, where,
join, orderBy) callers use that call directly; this module holds the
operators that need a composition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.times import exact_mean


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_columns(df: DataFrame, prefix: str, cols: Sequence[str]) -> DataFrame:
    """Rename ``cols`` to ``prefix + name``, keeping their position."""
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in cols})


def _negated(df: DataFrame, name: str) -> Column:
    """A column that sorts in the opposite order of ``name``."""
    kind = df.schema[name].dataType
    c = F.col(name)
    if isinstance(kind, T.DateType):
        return -F.unix_date(c)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast(kind), c)
    if isinstance(kind, T.NumericType):
        return -c
    raise TypeError(f"cannot reverse the order of {name} ({kind.simpleString()})")


def extreme_struct(
    df: DataFrame, measure: str, tie_breakers: Sequence[str], payload: Sequence[str], highest: bool
) -> Column:
    """Aggregate expression picking the row with the highest (or lowest)
    ``measure``; ties go to the smallest ``tie_breakers``.

    The result is a struct with fields ``measure`` and ``payload``. It is a
    plain ``min`` over a struct, so Spark aggregates it partially on each
    partition before the shuffle; a hot group costs no more than any other.
    """
    key = _negated(df, measure) if highest else F.col(measure)
    fields = [key.alias("_order")] + [F.col(t).alias(f"_tie{i}") for i, t in enumerate(tie_breakers)]
    fields += [F.col(measure).alias(measure)] + [F.col(p).alias(p) for p in payload if p != measure]
    return F.min(F.struct(*fields))


def pair_extremes(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    payload: Sequence[str],
    prefixes: tuple[str, str] = ("max_", "min_"),
    tie_breakers: Sequence[str] = (),
    ties: str = "first",
) -> DataFrame:
    """Put each group's highest and lowest row side by side.

    Rows with a null ``measure`` are ignored. With ``ties="first"`` each side
    keeps one row, the smallest by ``tie_breakers`` (default: the payload);
    with ``ties="all"`` every tied high row is paired with every tied low row.
    """
    keys, payload = list(keys), list(payload)
    ties_by = list(tie_breakers) or payload
    rows = df.where(F.col(measure).isNotNull())
    hi_prefix, lo_prefix = prefixes
    if ties == "first":
        agg = rows.groupBy(*keys).agg(
            extreme_struct(rows, measure, ties_by, payload, highest=True).alias("_hi"),
            extreme_struct(rows, measure, ties_by, payload, highest=False).alias("_lo"),
        )
        cols = [F.col(k) for k in keys]
        for side, prefix in (("_hi", hi_prefix), ("_lo", lo_prefix)):
            cols += [F.col(f"{side}.{c}").alias(f"{prefix}{c}") for c in [measure] + [p for p in payload if p != measure]]
        return agg.select(*cols)
    if ties != "all":
        raise ValueError("ties must be 'first' or 'all'")
    bounds = rows.groupBy(*keys).agg(F.max(measure).alias("_hi"), F.min(measure).alias("_lo"))
    cols = [measure] + [p for p in payload if p != measure]
    marked = rows.join(bounds, keys)
    high = prefix_columns(marked.where(F.col(measure) == F.col("_hi")).select(*keys, *cols), hi_prefix, cols)
    low = prefix_columns(marked.where(F.col(measure) == F.col("_lo")).select(*keys, *cols), lo_prefix, cols)
    return high.join(low, keys)


def group_mean(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Mean of ``value`` per key; nulls are skipped and an all-null group gives null.

    Decimal values are summed exactly and divided once.
    """
    kind = df.schema[value].dataType
    mean = exact_mean(F.col(value)) if isinstance(kind, T.DecimalType) else F.avg(value)
    return df.groupBy(*keys).agg(mean.alias(name or f"avg_{value}"))


def group_min_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Maximum and minimum of ``value`` per key in one aggregation."""
    return df.groupBy(*keys).agg(F.max(value).alias(f"max_{value}"), F.min(value).alias(f"min_{value}"))


def row_number_in_group(df: DataFrame, keys: Sequence[str], order_by: Sequence, name: str = "row_number") -> DataFrame:
    """Number rows 1..n within each group in ``order_by`` order."""
    w = Window.partitionBy(*keys).orderBy(*[_col(c) for c in order_by])
    return df.withColumn(name, F.row_number().over(w))


def top_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence, n: int = 1, ties: bool = False) -> DataFrame:
    """Keep each group's first ``n`` rows in ``order_by`` order.

    With ``ties`` rows tied with the n-th are kept too. Spark plans the filter
    on the rank as a group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*[_col(c) for c in order_by])
    fn = F.rank() if ties else F.row_number()
    return df.withColumn("_rn", fn.over(w)).where(F.col("_rn") <= n).drop("_rn")


def preview_top_n(df: DataFrame, order_by: Sequence, n: int = 20, rank_name: str | None = "rank") -> DataFrame:
    """The first ``n`` rows in a total order, numbered 1..n.

    Planned as a top-k per partition plus a final merge, never a full sort.
    """
    order = [_col(c) for c in order_by]
    top = df.orderBy(*order).limit(n)
    if rank_name is None:
        return top
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def join_on_value(agg: DataFrame, rows: DataFrame, agg_col: str, row_col: str) -> DataFrame:
    """Match each aggregated value to every row holding that value; ties all kept."""
    return agg.alias("a").join(rows.alias("r"), F.col(f"a.{agg_col}") == F.col(f"r.{row_col}"))
