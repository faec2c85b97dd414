"""Small hand-made race archive with known answers.

Drivers 2 and 3 share a birth date; 4 shares one with 1 but never races;
5 has no pit stops. Race 30 has no entrants. The '\\N' values and the clock
duration are deliberate dirty-data cases made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.schemas import DRIVER_STANDINGS, DRIVERS, PIT_STOPS, RACES, RESULTS

D = dt.date
PUBLISHED = dt.datetime(2020, 8, 1, 12, 0, 0)


def _frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    drivers = _frame(spark, DRIVERS, [
        dict(driver_id=1, driver_ref="arden", code="ARD", forename="Ana", surname="Arden", dob=D(1980, 3, 10)),
        dict(driver_id=2, driver_ref="vayra", code=None, forename="Bo", surname="Väyrä", dob=D(1990, 6, 15)),
        dict(driver_id=3, driver_ref="de_luz", code="\\N", forename="Cy", surname="de Luz", dob=D(1990, 6, 15)),
        dict(driver_id=4, driver_ref="dunn", code="DUN", forename="Di", surname="Dunn", dob=D(1980, 3, 10)),
        dict(driver_id=5, driver_ref="eke", code="EKE", forename="Ed", surname="Eke", dob=D(2000, 1, 10)),
    ])
    races = _frame(spark, RACES, [
        dict(race_id=10, year=2019, round=1, series="Cup", circuit_id=1, name="Alpha GP", race_date=D(2019, 5, 12)),
        dict(race_id=20, year=2020, round=1, series="Cup", circuit_id=2, name="Beta GP", race_date=D(2020, 7, 5)),
        dict(race_id=30, year=2021, round=1, series="Cup", circuit_id=3, name="Gamma GP", race_date=D(2021, 4, 18)),
    ])
    result_rows = [(1, 10, 1, 1), (2, 10, 2, 2), (3, 10, 3, 10), (4, 20, 5, 1), (5, 20, 1, 2), (6, 20, 2, 3)]
    results = _frame(spark, RESULTS, [
        dict(result_id=i, race_id=r, driver_id=d, constructor_id=1, grid=o, position=o, position_text=str(o),
             position_order=o, points=0.0, laps=10, status_id=1, published_at=PUBLISHED)
        for i, r, d, o in result_rows
    ])
    pit_stops = _frame(spark, PIT_STOPS, [
        dict(race_id=r, driver_id=d, stop=s, lap=s * 5, time_of_day="14:00:00", duration=v)
        for r, d, s, v in [
            (10, 1, 1, "20.000"), (10, 1, 2, "22.000"), (10, 2, 1, "23.500"), (10, 2, 2, "1:02.500"),
            (10, 3, 1, "25.000"), (20, 1, 1, "24.000"), (20, 2, 1, "\\N"),
        ]
    ])
    standings = _frame(spark, DRIVER_STANDINGS, [
        dict(standing_id=i, race_id=r, driver_id=d, points=0.0, position=1, position_text="1", wins=w)
        for i, (r, d, w) in enumerate([(10, 1, 10), (10, 2, 9), (10, 3, 0), (20, 1, 10), (20, 2, 9), (20, 5, 9)], 1)
    ])
    return {"drivers": drivers, "races": races, "results": results, "pit_stops": pit_stops, "driver_standings": standings}
