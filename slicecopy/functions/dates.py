"""Integer dates in yyyyMMdd form.

Source tables keep dates as INT.  These expressions test and convert them with
plain integer arithmetic, so an impossible value such as 20230229 yields false
or NULL instead of an error, and everything stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parts(c: Column) -> tuple[Column, Column, Column]:
    year = F.floor(c / 10000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    return year, month, day


def days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
    )


def is_valid_yyyymmdd(c: Column) -> Column:
    """True if ``c`` read as yyyyMMdd is a real Gregorian date in years 1..9999.

    NULL stays NULL, so callers can tell missing values from bad ones.
    """
    year, month, day = _parts(c)
    ok = (
        (c >= 10000)
        & year.between(1, 9999)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= F.coalesce(days_in_month(year, month), F.lit(0)))
    )
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(ok)


def yyyymmdd_to_date(c: Column) -> Column:
    """DATE for a valid yyyyMMdd integer, NULL otherwise."""
    year, month, day = _parts(c)
    return F.when(is_valid_yyyymmdd(c), F.make_date(year, month, day))


def date_to_yyyymmdd(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_index(c: Column) -> Column:
    """year * 12 + month of a yyyyMMdd integer."""
    year, month, _ = _parts(c)
    return year * 12 + month
