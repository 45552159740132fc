"""The date dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    dayofyear,
    expr,
    last_day,
    month,
    quarter,
    weekday,
    weekofyear,
)

from tallyhouse.functions.dates import date_key, month_start, year_month


def is_complete_month(day: Column, last_date: Column) -> Column:
    """Return whether the month containing `day` ends on or before the extract's `last_date`."""
    return last_day(day) <= last_date


def dim_date(staging: DataFrame) -> DataFrame:
    """Build one row per day for every calendar year that staging spans, so periods without sales are included."""
    days = (
        staging.agg(
            F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts")
        )
        .selectExpr(
            "to_date(last_ts) AS last_date",
            "explode(sequence(year(first_ts), year(last_ts))) AS year",
        )
        .withColumn(
            "full_date",
            expr("explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31)))"),
        )
    )
    day = col("full_date")
    return days.select(
        date_key(day).alias("date_key"),
        day,
        "year",
        quarter(day).alias("quarter"),
        date_format(day, "'Q'Q").alias("quarter_name"),
        date_format(day, "yyyy-'Q'Q").alias("year_quarter"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        date_format(day, "MMM").alias("month_short"),
        year_month(day).alias("year_month"),
        month_start(day).alias("month_start"),
        last_day(day).alias("month_end"),
        dayofmonth(day).alias("day_of_month"),
        (weekday(day) + 1).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        date_format(day, "EEE").alias("day_short"),
        weekofyear(day).alias("week_of_year"),
        dayofyear(day).alias("day_of_year"),
        (weekday(day) >= 5).alias("is_weekend"),
        is_complete_month(day, col("last_date")).alias("is_complete_month"),
    )
