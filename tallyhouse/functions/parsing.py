"""Strict string parsers. Each returns null if the input is malformed or doesn't fit the target type.

Spark's casts accept padding, exponents and partial dates, so input is validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_replace, when
from pyspark.sql.types import DataType

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
PLAIN_DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Excel serial dates for 0001-01-01, 1904-01-01 and 10000-01-01; day 0 is 1899-12-30.
FIRST_SERIAL_DAY = -693_593
EPOCH_1904_OFFSET_DAYS = 1_462
END_SERIAL_DAY = 2_958_466
SECONDS_PER_DAY = 86_400


def cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast `text` to `data_type` if the entire string matches `pattern`."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_whole_number(text: Column, data_type: DataType | str) -> Column:
    """Parse an integer that may be formatted as a float, such as '700123.0'."""
    return cast_if_matches(
        regexp_replace(text, r"\.0+\z", ""), INTEGER_PATTERN, data_type
    )


def parse_excel_integer(value: Column) -> Column:
    """Parse an Excel number, possibly in scientific notation, if it has no fractional part."""
    integer_value = value.try_cast("decimal(38,0)")
    return when(integer_value.cast("double") == value.try_cast("double"), integer_value)


def parse_excel_timestamp(serial_date: Column, uses_1904_epoch: Column) -> Column:
    """Convert an Excel serial date (1900 or 1904 date system) to a timestamp, rounded to the nearest second."""
    days = serial_date.try_cast("decimal(27,18)") + when(
        uses_1904_epoch, EPOCH_1904_OFFSET_DAYS
    ).otherwise(0)
    seconds = F.round(days * SECONDS_PER_DAY).cast("bigint")
    in_range = seconds.between(
        FIRST_SERIAL_DAY * SECONDS_PER_DAY, END_SERIAL_DAY * SECONDS_PER_DAY - 1
    )
    return when(
        in_range,
        expr("TIMESTAMP_NTZ '1899-12-30'") + seconds * expr("INTERVAL 1 SECOND"),
    )
