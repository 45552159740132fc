"""Exact arithmetic on monetary amounts. Ties round away from zero, and a zero or null divisor returns null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod
from pyspark.sql.types import DecimalType

from tallyhouse.schemas import EXACT_AMOUNT, PERCENT, ROUNDED_AMOUNT


def total(amount: Column | str) -> Column:
    """Return the unrounded sum, cast to a fixed type so that re-aggregated sums keep their scale when divided."""
    return F.sum(amount).cast(EXACT_AMOUNT)


def total_or_zero(amount: Column | str) -> Column:
    """Like `total`, but return 0 when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(EXACT_AMOUNT)


def round_to_pence(amount: Column | str) -> Column:
    """Round an amount to two decimal places."""
    return F.round(amount, 2).cast(ROUNDED_AMOUNT)


def quotient(
    dividend: Column, divisor: Column, result: DecimalType = ROUNDED_AMOUNT
) -> Column:
    """Return the exact quotient, rounded once to the scale of `result`.

    Decimal division rounds implicitly, so a value just below a tie could be rounded up twice. Subtracting the
    remainder first makes the division exact at one digit beyond the target scale, which avoids double rounding.
    """
    working_scale = result.scale + 1
    scaled = dividend * lit(Decimal(10**working_scale))
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        DecimalType(30, 0)
    )
    return F.round(
        truncated * lit(Decimal(1).scaleb(-working_scale)), result.scale
    ).cast(result)


def percent(part: Column, whole: Column, result: DecimalType = PERCENT) -> Column:
    """Return `part` as a rounded percentage of `whole`, on a scale of 0 to 100."""
    return quotient(part * 100, whole, result)


def percent_of_total(col_name: str) -> Column:
    """Return a column as a percentage of its grand total. Uses a single partition, so only suits small summaries."""
    return percent(col(col_name), F.sum(col_name).over(Window.partitionBy()))


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def change(current: Column, previous: Column) -> Column:
    """Return `current` minus `previous`. A null `current` counts as 0; a null `previous` returns null."""
    return coalesce(current, lit(0)) - previous


def growth_rate(current: Column, previous: Column) -> Column:
    """Divide `change` by the absolute previous value, so that a smaller loss counts as positive growth."""
    return ratio(change(current, previous), F.abs(previous))
