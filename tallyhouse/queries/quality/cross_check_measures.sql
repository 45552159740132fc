-- Seven figures from the views, beside the same figures unrounded and looking back by calendar.
WITH months AS (
    SELECT month_start AS traded, sum(line_revenue) AS revenue, count(DISTINCT new_customer) AS newcomers
    FROM described_sales
    GROUP BY ALL
), days AS (
    SELECT full_date AS traded, sum(line_revenue) AS revenue FROM described_sales GROUP BY ALL
), figures(measure, period, view_value, measure_value) AS (
    SELECT unnest(['net_revenue', 'total_orders', 'return_rate_pct']), 'all',
           unnest([net_revenue::DOUBLE, total_orders, return_rate_pct]),
           unnest((SELECT [sum(line_revenue), count(DISTINCT sale_invoice), 100 * abs(sum(returned)) / sum(sold)]
                   FROM described_sales))
    FROM kpi_summary
    UNION ALL
    SELECT unnest(['yoy_growth_pct', 'revenue_3mo_moving_avg', 'new_customers']), year_month,
           unnest([yoy_growth_pct::DOUBLE, revenue_3mo_moving_avg, new_customers]),
           unnest([100 * (m.revenue - y.revenue) / nullif(abs(y.revenue), 0),
                   (SELECT avg(revenue) FROM months WHERE date_diff('month', traded, month_start) BETWEEN 0 AND 2),
                   m.newcomers])
    FROM monthly_sales
    JOIN months m ON m.traded = month_start
    LEFT JOIN months y ON y.traded = month_start - INTERVAL 1 YEAR
    UNION ALL
    SELECT 'revenue_7d_moving_avg', full_date::VARCHAR, revenue_7d_moving_avg,
           (SELECT coalesce(sum(revenue), 0) / 7 FROM days WHERE traded BETWEEN full_date - 6 AND full_date)
    FROM daily_sales
    WHERE full_date >= (SELECT min(traded) + 6 FROM days)
)
SELECT *, (view_value IS NULL AND measure_value IS NULL) OR (abs(view_value - measure_value) < 0.011) IS TRUE AS agrees
FROM figures
