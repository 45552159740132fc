"""Labels and colours for KPI cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, when
from pyspark.sql.types import DecimalType

from tallyhouse.functions.money import change, growth_rate, percent, quotient

# KPI card colours and symbols for an increase, a decrease and a missing baseline.
UP_COLOUR, DOWN_COLOUR, NEUTRAL_COLOUR = "#1F9D6B", "#D0454C", "#8A8F98"
UP_SIGN = "▲"
DOWN_SIGN = "▼"
NEUTRAL_SIGN = "—"


def format_compact_amount(amount: Column) -> Column:
    """Format an amount as '£1.20M', '£1.2K' or '£123'. The unit is chosen before rounding."""

    def format_scaled(unit: int, decimals: int, suffix: str) -> Column:
        scaled = quotient(amount, lit(unit), DecimalType(24, decimals))
        return concat(
            when(scaled < 0, "-£").otherwise("£"),
            F.abs(scaled).cast("string"),
            lit(suffix),
        )

    abs_amount = F.abs(amount)
    return (
        when(abs_amount >= 1_000_000, format_scaled(1_000_000, 2, "M"))
        .when(abs_amount >= 1_000, format_scaled(1_000, 1, "K"))
        .otherwise(format_scaled(1, 0, ""))
    )


def growth_text(current: Column, last_year: Column) -> Column:
    """Format year-over-year growth as '▲ 1.2% vs LY', or a dash if `last_year` is null or zero."""
    sign = when(change(current, last_year) >= 0, UP_SIGN).otherwise(DOWN_SIGN)
    abs_pct = F.abs(percent(change(current, last_year), last_year, DecimalType(28, 1)))
    return coalesce(
        concat(sign, lit(" "), abs_pct.cast("string"), lit("% vs LY")),
        lit(NEUTRAL_SIGN),
    )


def growth_colour(current: Column, last_year: Column) -> Column:
    """Return the colour for the corresponding `growth_text` label."""
    rate = growth_rate(current, last_year)
    return (
        when(rate >= 0, UP_COLOUR).when(rate < 0, DOWN_COLOUR).otherwise(NEUTRAL_COLOUR)
    )
