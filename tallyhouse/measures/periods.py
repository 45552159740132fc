"""Time intelligence metrics: prior year, prior month, to-date totals and moving averages.

A period is the set of selected days that share the same values for a grouping's date attributes. Date filters
determine the output periods but never restrict their lookback windows. Revenue is pre-aggregated per `step`
(monthly grain where sufficient, otherwise daily) and mapped to periods by equi-joins with tables derived from
the calendar. Each window partition holds one group's steps, so its size is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    lag,
    last_day,
    lead,
    lit,
    nullif,
    row_number,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.money import ratio, total
from tallyhouse.operators.combine import join_metrics, union_by_name
from tallyhouse.operators.facts import last_sale_date
from tallyhouse.operators.star import (
    DATE_ATTRIBUTES,
    MONTH_ATTRIBUTES,
    Filters,
    select_filters,
    passes,
)
from tallyhouse.schemas import EXACT_AMOUNT
from tallyhouse.warehouse import Warehouse

# Net revenue over a period's dates, shifted back by the given number of months.
MONTHS_BACK = {
    "net_revenue": 0,
    "net_revenue_pm": 1,
    "net_revenue_ly": 12,
    "aligned_revenue_ly": 12,
}
# Mean daily revenue over the given number of days up to the period end; days without sales lines count as 0.
TRAILING_DAYS = {"revenue_7d_moving_avg": 7, "revenue_30d_moving_avg": 30}
# Mean monthly revenue over the three months up to the period end; months without sales lines are excluded.
THREE_MONTH_MOVING_AVG = "revenue_3m_moving_avg"
TO_DATE_METRICS = ("revenue_ytd", "revenue_ytd_ly", "running_total_revenue")
ORDERS_LAST_YEAR = "orders_ly"

REVENUE_METRICS = (
    *MONTHS_BACK,
    THREE_MONTH_MOVING_AVG,
    *TRAILING_DAYS,
    *TO_DATE_METRICS,
)
TIME_METRICS = (
    *(name for name in REVENUE_METRICS if name != "net_revenue"),
    ORDERS_LAST_YEAR,
)


class Periods:
    """Compute time intelligence metrics for the periods defined by a grouping and its filters.

    `step_attribute` is the calendar column required in the inputs to `revenue_figures` and
    `orders_last_year`; `groups` holds the non-date grouping attributes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        by: Sequence[str],
        filters: Filters,
        metrics: Collection[str],
    ) -> None:
        self.groups = [name for name in by if name not in DATE_ATTRIBUTES]
        self._labels = [name for name in by if name in DATE_ATTRIBUTES]
        self._figures = [name for name in REVENUE_METRICS if name in metrics]
        self._fact = warehouse.fact_sales

        self._date_filters = date_filters = select_filters(filters, DATE_ATTRIBUTES)
        daily_metrics = {"aligned_revenue_ly", *TRAILING_DAYS}.intersection(metrics)
        self._monthly = not daily_metrics and MONTH_ATTRIBUTES.issuperset(
            [*self._labels, *date_filters]
        )
        self.step_attribute = "month_start" if self._monthly else "full_date"
        self._step_length = expr(
            "INTERVAL 1 MONTH" if self._monthly else "INTERVAL 1 DAY"
        )

        calendar = warehouse.dim_date.withColumn("step", col(self.step_attribute))
        self._steps = calendar.where("step = full_date")
        self._selected = self._with_month_ends(self._steps.where(passes(date_filters)))
        last_step = F.max(struct("step", "closes_month")).alias("last")
        self._ends = (
            self._selected.groupBy(*self._labels)
            .agg(last_step)
            .select(*self._labels, "last.*")
        )

    def look_back_filters(self) -> Filters:
        """Return a date filter covering every lookback window, so other years can be pruned from the scan.

        Daily moving averages default to 0 for any group with sales history, so they require all years.
        """
        if (
            self._date_filters.keys() <= {"is_complete_month"}
            or TRAILING_DAYS.keys() & self._figures
        ):
            return {}
        years = [
            year
            for (year,) in self._selected.select(F.year("step")).distinct().collect()
        ]
        return {"year": sorted({*years, *(year - 1 for year in years)})}

    def revenue_figures(self, lines: DataFrame) -> list[DataFrame]:
        """Return DataFrames of the requested revenue metrics, to be merged on the group and period keys."""
        step = col(self.step_attribute).alias("step")
        revenue = lines.groupBy(*self.groups, step).agg(
            total("line_revenue").alias("revenue")
        )
        span_metrics = [
            name
            for name in self._figures
            if name in MONTHS_BACK or name == THREE_MONTH_MOVING_AVG
        ]
        timeline_metrics = [name for name in self._figures if name not in span_metrics]
        metric_dfs = [self._span_figures(revenue, span_metrics)] if span_metrics else []
        return (
            [*metric_dfs, self._timeline_figures(revenue, timeline_metrics)]
            if timeline_metrics
            else metric_dfs
        )

    def orders_last_year(self, sale_lines: DataFrame) -> DataFrame:
        """Count distinct invoices per group for the same period in the prior year."""
        prior_year_lines = sale_lines.withColumnRenamed(
            self.step_attribute, "step"
        ).join(self._span("net_revenue_ly"), "step")
        order_count = nullif(count_distinct("invoice_no"), lit(0))
        return prior_year_lines.groupBy(*self.groups, *self._labels).agg(
            order_count.alias(ORDERS_LAST_YEAR)
        )

    def _with_month_ends(self, steps: DataFrame) -> DataFrame:
        """Add `closes_month`, which flags month-end dates whose period also includes the previous day."""
        month_window = Window.partitionBy(*self._labels, "year_month").orderBy("step")
        extends_to_month_end = (col("step") == col("month_end")) & (
            lag("step").over(month_window) == date_sub("step", 1)
        )
        closes_month = (
            lit(False) if self._monthly else coalesce(extends_to_month_end, lit(False))
        )
        return steps.select(*self._labels, "step", closes_month.alias("closes_month"))

    @staticmethod
    def _earlier_end(months: int) -> Column:
        """Shift `step` back by `months`, aligning to the month end when `closes_month` is true."""
        shifted_step = add_months("step", -months)
        return when(col("closes_month"), last_day(shifted_step)).otherwise(shifted_step)

    def _span(self, metric: str) -> DataFrame:
        """Return one row per period and step that contributes to the metric."""
        if metric == THREE_MONTH_MOVING_AVG:
            periods = self._ends
            start = self._earlier_end(3) + self._step_length
            end = col("step")
        else:
            months = MONTHS_BACK[metric]
            periods = self._selected
            start = add_months("step", -months)
            end = self._earlier_end(months)
        span = periods.select(
            *self._labels,
            explode(sequence(start, end, self._step_length)).alias("step"),
        )
        if metric == "aligned_revenue_ly":
            span = self._up_to_cutoff_day(span)
        # Deduplicate: several days at the end of a long month can map to the last day of a shorter one.
        return span if self._monthly else span.distinct()

    def _up_to_cutoff_day(self, span: DataFrame) -> DataFrame:
        """For periods ending in an incomplete month, keep only days up to the last sale's day of month."""
        day_limits = self._ends.withColumn("cutoff", last_sale_date(self._fact)).select(
            *self._labels,
            expr("if(last_day(step) > cutoff, day(cutoff), 31) AS day_limit"),
        )
        return (
            join_metrics(span, day_limits, self._labels)
            .where("day(step) <= day_limit")
            .drop("day_limit")
        )

    def _span_figures(self, revenue: DataFrame, metrics: Sequence[str]) -> DataFrame:
        spans = union_by_name(
            self._span(name).withColumn("figure", lit(name)) for name in metrics
        )
        aggregates = []
        for name in metrics:
            matches_metric = col("figure") == name
            aggregate = total(when(matches_metric, col("revenue")))
            if name == THREE_MONTH_MOVING_AVG:
                # Count distinct months with sales lines using a bitmask to avoid a second shuffle.
                aggregate = ratio(
                    aggregate,
                    bit_count(bit_or(when(matches_metric, expr("1 << month(step)")))),
                )
            aggregates.append(aggregate.alias(name))
        return (
            revenue.join(spans, "step")
            .groupBy(*self.groups, *self._labels)
            .agg(*aggregates)
        )

    def _timeline(self, revenue: DataFrame) -> DataFrame:
        """Densify revenue to one row per group and calendar step, with nulls for steps without sales lines."""
        group_window = Window.partitionBy(*self.groups).orderBy("step")
        bounds = self._steps.selectExpr(
            "min(step) AS first_step", "max(step) AS last_step"
        )
        date_ranges = join_metrics(revenue, bounds).select(
            *self.groups,
            "revenue",
            col("step").alias("traded"),
            when(row_number().over(group_window) == 1, col("first_step"))
            .otherwise(col("step"))
            .alias("since"),
            coalesce(
                lead("step").over(group_window) - self._step_length, "last_step"
            ).alias("until"),
        )
        dense_df = date_ranges.withColumn(
            "step", explode(sequence("since", "until", self._step_length))
        )
        return dense_df.select(
            *self.groups, "step", expr("if(step = traded, revenue, NULL) AS revenue")
        )

    def _timeline_figures(
        self, revenue: DataFrame, metrics: Sequence[str]
    ) -> DataFrame:
        timeline = self._timeline(revenue)
        group_window = Window.partitionBy(*self.groups).orderBy("step")
        metric_exprs = {}
        for name in metrics:
            if name in TRAILING_DAYS:
                trailing_window = group_window.rowsBetween(1 - TRAILING_DAYS[name], 0)
                metric_exprs[name] = ratio(
                    coalesce(F.sum("revenue").over(trailing_window), lit(0)),
                    count("step").over(trailing_window),
                )
            elif name == "running_total_revenue":
                timeline = timeline.join(
                    self._selected.selectExpr("step", "true AS is_selected"),
                    "step",
                    "left",
                )
                metric_exprs[name] = (
                    expr("sum(if(is_selected, revenue, NULL))")
                    .over(group_window)
                    .cast(EXACT_AMOUNT)
                )
            else:
                year_window = Window.partitionBy(*self.groups, F.year("step")).orderBy(
                    "step"
                )
                metric_exprs[name] = (
                    F.sum("revenue").over(year_window).cast(EXACT_AMOUNT)
                )

        # Look up each metric at the period end, or one year earlier for prior-year YTD.
        months_back = {name: 12 if name == "revenue_ytd_ly" else 0 for name in metrics}
        lookup_dates = union_by_name(
            self._ends.select(
                *self._labels,
                self._earlier_end(months).alias("step"),
                lit(months).alias("back"),
            )
            for months in set(months_back.values())
        )
        metric_cols = [
            when(col("back") == months, col(name)).alias(name)
            for name, months in months_back.items()
        ]
        period_end_metrics = (
            timeline.withColumns(metric_exprs)
            .join(lookup_dates, "step")
            .select(*self.groups, *self._labels, *metric_cols)
        )
        return period_end_metrics.dropna("all", subset=list(metrics))
