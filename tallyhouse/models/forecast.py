"""Daily revenue forecasts per category: a recent level scaled by day-of-week and yearly seasonality.

Seasonality is fitted across all categories because individual categories are too noisy. After the first
aggregation, every DataFrame has at most one row per category and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    signum,
    sqrt,
    when,
)

from tallyhouse.functions.money import ratio
from tallyhouse.models.backtest import with_days_to_cutoff
from tallyhouse.operators.combine import join_metrics
from tallyhouse.operators.star import sales_totals
from tallyhouse.schemas import EXACT_AMOUNT
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse import Warehouse

# Use whole weeks so that every weekday is weighted equally.
LEVEL_DAYS = 56
YEAR_DAYS = 364


def _fit_seasonality(history: DataFrame, horizon_days: int) -> DataFrame:
    """Return one row with the weekday weights (indexed by age modulo 7) and the seasonal factor for the horizon."""
    daily_totals = history.groupBy("age").agg(
        greatest(F.sum("revenue"), lit(0.0)).alias("revenue")
    )
    age = col("age")

    def sum_revenue(min_age: int, num_days: int, weekday: int | None = None) -> Column:
        condition = age.between(min_age, min_age + num_days - 1)
        if weekday is not None:
            condition &= age % 7 == weekday
        return F.sum(when(condition, col("revenue")).otherwise(0))

    weekday_weights = [
        coalesce(
            ratio(7 * sum_revenue(0, YEAR_DAYS, weekday), sum_revenue(0, YEAR_DAYS)),
            lit(1.0),
        )
        for weekday in range(7)
    ]
    horizon_mean_last_year = (
        sum_revenue(YEAR_DAYS - horizon_days, horizon_days) / horizon_days
    )
    level_last_year = sum_revenue(YEAR_DAYS, LEVEL_DAYS) / LEVEL_DAYS
    # A single prior year gives a noisy estimate, so take the square root to shrink the factor towards 1.
    seasonal_factor = when(
        F.max(age) >= YEAR_DAYS + LEVEL_DAYS - 1,
        sqrt(ratio(horizon_mean_last_year, level_last_year)),
    )
    return daily_totals.agg(
        array(*weekday_weights).alias("weekday_weights"),
        coalesce(seasonal_factor, lit(1.0)).alias("season"),
        least(F.max(age) + 1, lit(LEVEL_DAYS)).alias("level_days"),
    )


def forecast_daily_revenue(
    warehouse: Warehouse, horizon_days: int = 28, clip_quantile: float = 0.98
) -> DataFrame:
    """Forecast the last `horizon_days` from earlier data, alongside actual revenue and a flat baseline.

    For fitting, absolute daily revenue is clipped at its category's `clip_quantile`, so a single bulk order
    doesn't skew the level. A value of 1 disables clipping.
    """
    revenue = sales_totals(
        warehouse, ["product_category", "full_date"], ["net_revenue"]
    )
    daily_revenue = materialise(
        with_days_to_cutoff(revenue, "full_date", warehouse.fact_sales, horizon_days),
        "daily-revenue",
    )
    clip_threshold = percentile(F.abs("net_revenue"), clip_quantile).over(
        Window.partitionBy("product_category")
    )
    clipped_revenue = signum("net_revenue") * least(
        F.abs("net_revenue"), clip_threshold
    )
    history = daily_revenue.where("age >= 0").withColumn("revenue", clipped_revenue)
    levels = history.groupBy("product_category").agg(
        expr("max(date_add(full_date, age)) AS cutoff"),
        expr(
            f"double(sum(if(age < {horizon_days}, net_revenue, 0))) / {horizon_days} AS baseline_revenue"
        ),
        expr(f"sum(if(age < {LEVEL_DAYS}, revenue, 0)) AS recent_revenue"),
    )
    forecasts = (
        join_metrics(levels, _fit_seasonality(history, horizon_days))
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .selectExpr(
            "product_category",
            "date_add(cutoff, ahead) AS full_date",
            "baseline_revenue",
            "recent_revenue / level_days * weekday_weights[pmod(-ahead, 7)] * season AS forecast_revenue",
        )
    )
    actual_revenue = (
        coalesce("net_revenue", lit(0)).cast(EXACT_AMOUNT).alias("actual_revenue")
    )
    return forecasts.join(
        daily_revenue, ["product_category", "full_date"], "left"
    ).select(
        "product_category",
        "full_date",
        actual_revenue,
        "baseline_revenue",
        "forecast_revenue",
    )
