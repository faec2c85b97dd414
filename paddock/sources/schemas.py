"""Declared schemas of the race-archive tables.

Every reader selects columns by name with these types, so files may carry
extra columns or a different column order.
"""

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


DRIVERS = _schema(
    ("driver_id", _L), ("driver_ref", _S), ("number", _I), ("code", _S),
    ("forename", _S), ("surname", _S), ("dob", _DATE), ("nationality", _S),
)
RACES = _schema(
    ("race_id", _L), ("year", _I), ("round", _I), ("series", _S), ("circuit_id", _L),
    ("name", _S), ("race_date", _DATE), ("race_time", _S),
)
RESULTS = _schema(
    ("result_id", _L), ("race_id", _L), ("driver_id", _L), ("constructor_id", _L),
    ("car_number", _I), ("grid", _I), ("position", _I), ("position_text", _S),
    ("position_order", _I), ("points", _D), ("laps", _I), ("finish_time", _S),
    ("milliseconds", _L), ("fastest_lap", _I), ("fastest_lap_time", _S),
    ("status_id", _L), ("published_at", _TS),
)
PIT_STOPS = _schema(
    ("race_id", _L), ("driver_id", _L), ("stop", _I), ("lap", _I),
    ("time_of_day", _S), ("duration", _S),
)
LAP_TIMES = _schema(
    ("race_id", _L), ("driver_id", _L), ("lap", _I), ("position", _I), ("lap_time", _S),
    ("milliseconds", _I), ("recorded_at", _TS), ("received_at", _TS),
)
DRIVER_STANDINGS = _schema(
    ("standing_id", _L), ("race_id", _L), ("driver_id", _L), ("points", _D),
    ("position", _I), ("position_text", _S), ("wins", _I),
)
QUALIFYING = _schema(
    ("qualify_id", _L), ("race_id", _L), ("driver_id", _L), ("constructor_id", _L),
    ("car_number", _I), ("position", _I), ("q1", _S), ("q2", _S), ("q3", _S),
)
CIRCUITS = _schema(
    ("circuit_id", _L), ("circuit_ref", _S), ("name", _S), ("location", _S),
    ("country", _S), ("lat", _D), ("lng", _D), ("alt", _I),
)
CONSTRUCTORS = _schema(
    ("constructor_id", _L), ("constructor_ref", _S), ("name", _S), ("nationality", _S),
)
RESULT_STATUS = _schema(("status_id", _L), ("status", _S))

TABLES = {
    "drivers": DRIVERS,
    "races": RACES,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "driver_standings": DRIVER_STANDINGS,
    "qualifying": QUALIFYING,
    "circuits": CIRCUITS,
    "constructors": CONSTRUCTORS,
    "result_status": RESULT_STATUS,
}

# The five tables the race report reads.
REPORT_TABLES = ("pit_stops", "results", "drivers", "races", "driver_standings")
