"""Column functions: duration and lap-time parsing, ages, codes, name keys."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paddock.functions.ages import age_years, calendar_years
from paddock.functions.names import filled_code, name_key
from paddock.functions.times import duration_seconds, duration_status, lap_time_ms, plain_number


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("x")).first().x


def test_duration_forms(spark):
    cases = {
        "23.456": Decimal("23.456"), " 23.4 ": Decimal("23.400"), "1:02.500": Decimal("62.500"),
        "2:05": Decimal("125.000"), "17": Decimal("17.000"), "\\N": None, "": None, "n/a": None,
        "1:2.5": None, "23.4567": None, "-3.2": None, None: None,
    }
    for text, want in cases.items():
        assert _one(spark, duration_seconds, text) == want, text


def test_duration_status(spark):
    assert [_one(spark, duration_status, v) for v in ["23.1", "  ", "\\N", None, "n/a"]] == [
        "ok", "missing", "missing", "missing", "malformed"
    ]


def test_plain_number_is_literal(spark):
    assert _one(spark, plain_number, "1:02.500") is None
    assert float(_one(spark, plain_number, " 23.5 ")) == 23.5


def test_lap_time(spark):
    assert _one(spark, lap_time_ms, "1:16.590") == 76590
    assert _one(spark, lap_time_ms, " 0:59.001 ") == 59001
    assert _one(spark, lap_time_ms, "76.590") is None
    assert _one(spark, lap_time_ms, "\\N") is None


def test_calendar_age_leap_day(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2021, 2, 28)), (dt.date(2000, 2, 29), dt.date(2021, 3, 1)),
         (dt.date(2000, 2, 29), dt.date(2024, 2, 29)), (dt.date(1990, 6, 15), dt.date(2019, 5, 12))],
        "dob date, d date",
    )
    got = [r.a for r in df.select(calendar_years(F.col("dob"), F.col("d")).alias("a")).collect()]
    assert got == [20, 21, 24, 28]


def test_year_bases(spark):
    # 8,033 days old: 22 on a 365-day year, 21 on 365.25 or the calendar.
    df = spark.createDataFrame([(dt.date(2000, 1, 10),)], "dob date")
    r = df.select(*[age_years("dob", dt.date(2022, 1, 7), b).alias(f"b{i}") for i, b in enumerate([365, 365.25, "calendar"])]).first()
    assert (r.b0, r.b1, r.b2) == (22, 21, 21)


def test_filled_code(spark):
    df = spark.createDataFrame(
        [(" abc ", "X"), (None, "O'Brien"), ("", "de la Rosa"), ("\\N", "Li"), ("  ", "Väyrä")], "code string, surname string"
    )
    got = [r.c for r in df.select(filled_code(F.col("code"), F.col("surname")).alias("c")).collect()]
    assert got == ["abc", "OBR", "DEL", "LI", "VÄY"]


def test_name_key(spark):
    df = spark.createDataFrame([("  José  Ñúñez ",), ("Søren Łukasz",), (None,)], "n string")
    got = [r.k for r in df.select(name_key(F.col("n")).alias("k")).collect()]
    assert got == ["jose nunez", "soren lukasz", None]
