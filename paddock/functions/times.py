"""Parsing of text durations and lap times into numbers.

All parsing is done with built-in regular expressions and casts, so it stays
inside whole-stage code generation and never fails a job on bad text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_TYPE = "decimal(18,3)"

# 'S.fff' or 'M:SS.fff', with zero to three decimals.
_SECONDS_RE = r"^([0-9]+)(\.[0-9]{1,3})?$"
_CLOCK_RE = r"^([0-9]+):([0-9]{2}(\.[0-9]{1,3})?)$"
# A plain decimal number, the only form a numeric cast of the text accepts
# that the reports count in their literal mode.
_PLAIN_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# 'M:SS.mmm' lap and qualifying times.
_LAP_RE = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"
# Text forms that mean "no value".
MISSING_TEXT = ("", "\\N")
# White space trimmed from text values: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_missing_text(c: Column) -> Column:
    """True for null, empty or blank text and the text '\\N'."""
    t = trim_space(c)
    return c.isNull() | t.isin(*MISSING_TEXT)


def duration_seconds(c: Column) -> Column:
    """Seconds as an exact decimal from 'S.fff' or 'M:SS.fff' text; null otherwise."""
    t = trim_space(c)
    seconds = F.when(t.rlike(_SECONDS_RE), t.try_cast(SECONDS_TYPE))
    minutes = F.substring_index(t, ":", 1).try_cast("decimal(15,0)")
    rest = F.substring_index(t, ":", -1).try_cast(SECONDS_TYPE)
    clock = F.when(t.rlike(_CLOCK_RE), (minutes * 60 + rest).try_cast(SECONDS_TYPE))
    return F.coalesce(seconds, clock)


def duration_status(c: Column) -> Column:
    """'ok' for a parsed duration, 'missing' for absent text, else 'malformed'."""
    return (
        F.when(is_missing_text(c), F.lit("missing"))
        .when(duration_seconds(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def plain_number(c: Column) -> Column:
    """The value of plain decimal text such as '23.456', as an exact decimal.

    Clock forms, empty text, '\\N' and other text give null.
    """
    t = trim_space(c)
    return F.when(t.rlike(_PLAIN_NUMBER_RE), t.try_cast("decimal(28,9)"))


def lap_time_ms(c: Column) -> Column:
    """Milliseconds from 'M:SS.mmm' text, trimmed; null for anything else."""
    t = trim_space(c)
    rest = F.substring_index(t, ":", -1)
    ms = (
        F.substring_index(t, ":", 1).try_cast("bigint") * 60000
        + F.substring_index(rest, ".", 1).try_cast("bigint") * 1000
        + F.substring_index(rest, ".", -1).try_cast("bigint")
    )
    return F.when(t.rlike(_LAP_RE), ms.try_cast("int"))


def exact_mean(value: Column) -> Column:
    """Mean of a decimal column as a double: the exact sum divided once.

    The result does not depend on the order in which partial sums combine.
    """
    return F.sum(value).cast("double") / F.count(value)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamps without time zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, rounded toward minus infinity."""
    return F.floor(micros_between(start, end) / 1000).cast("bigint")
