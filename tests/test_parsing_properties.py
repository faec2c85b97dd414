"""Parsers agree with a plain-Python reading of the same formats on
generated text: digits, colons, dots, white space and junk characters."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.times import duration_seconds, duration_status, lap_time_ms

_WS = " \t\n\r\f\v"
pieces = st.sampled_from(["0", "1", "2", "5", "9", "12", "59", "60", ":", ".", " ", "\t", "-", "+", "a", "n/a", "\\N", "1:02.5", "23.456"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


def py_duration(text):
    if text is None:
        return None
    t = text.strip(_WS)
    if re.fullmatch(r"[0-9]+(\.[0-9]{1,3})?", t):
        return Decimal(t).quantize(Decimal("0.001")) if Decimal(t) < Decimal("1000000") else None
    m = re.fullmatch(r"([0-9]+):([0-9]{2}(\.[0-9]{1,3})?)", t)
    if m:
        v = Decimal(m.group(1)) * 60 + Decimal(m.group(2))
        return v.quantize(Decimal("0.001")) if v < Decimal("1000000") else None
    return None


def py_status(text):
    if text is None or text.strip(_WS) in ("", "\\N"):
        return "missing"
    return "ok" if py_duration(text) is not None else "malformed"


def py_lap_ms(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]+):([0-9]{2})\.([0-9]{3})", text.strip(_WS))
    if not m:
        return None
    v = int(m.group(1)) * 60000 + int(m.group(2)) * 1000 + int(m.group(3))
    return v if v < 2**31 else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        duration_seconds(F.col("v")).alias("d"), duration_status(F.col("v")).alias("s"), lap_time_ms(F.col("v")).alias("l")
    ).collect()
    for v, r in zip(values, got):
        assert r.d == py_duration(v), v
        assert r.s == py_status(v), v
        assert r.l == py_lap_ms(v), v


def py_calendar_years(dob, day):
    years = day.year - dob.year
    if (day.month, day.day) < (dob.month, dob.day):
        years -= 1
    return years


edge_dates = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)),
    st.sampled_from([dt.date(2000, 2, 29), dt.date(1996, 2, 29), dt.date(2001, 2, 28), dt.date(2001, 3, 1), dt.date(1999, 12, 31)]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(edge_dates, edge_dates), min_size=1, max_size=40))
def test_calendar_years_match_python(spark, pairs):
    from paddock.functions.ages import calendar_years

    df = spark.createDataFrame(pairs, "dob date, d date")
    got = [r.a for r in df.select(calendar_years(F.col("dob"), F.col("d")).alias("a")).collect()]
    assert got == [py_calendar_years(a, b) for a, b in pairs]
