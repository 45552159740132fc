"""Calendar keys derived from date or TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_format, dayofmonth, month, to_date, trunc, year


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def year_month(date_col: Column | str) -> Column:
    """Format the date as a yyyy-MM string."""
    return date_format(to_date(date_col), "yyyy-MM")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(date_col), "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
