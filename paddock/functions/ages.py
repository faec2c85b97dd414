"""Ages from birth dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed reference date of the reports' literal mode.
REPORT_AS_OF = dt.date(2022, 1, 7)


def as_date(value) -> Column:
    """A date column from a Column, a column name or a date; today when None."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.col(value)


def age_days(dob, as_of=None) -> Column:
    """Days from birth to ``as_of`` (today when not given)."""
    return F.datediff(as_date(as_of), as_date(dob))


def calendar_years(dob, as_of) -> Column:
    """Completed calendar years from ``dob`` to ``as_of``.

    A 29 February birthday completes on 1 March in non-leap years, since the
    (month, day) of 28 February sorts before (2, 29).
    """
    start, end = as_date(dob), as_date(as_of)
    before_birthday = (F.month(end) * 100 + F.dayofmonth(end)) < (F.month(start) * 100 + F.dayofmonth(start))
    return (F.year(end) - F.year(start) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_years(dob, as_of=None, basis="calendar") -> Column:
    """Age in whole years: ``basis`` 365 or 365.25 divides the days and truncates
    toward zero; ``"calendar"`` counts completed birthdays."""
    if basis == "calendar":
        return calendar_years(dob, as_date(as_of))
    return (age_days(dob, as_of) / F.lit(float(basis))).cast("int")


def value_spread(hi: Column, lo: Column) -> Column:
    """Maximum minus minimum."""
    return hi - lo
