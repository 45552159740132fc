-- Each state's month counts in itself, in the next two and a year on; only then do its years apply.
WITH months AS (
    SELECT selection_id, month_start AS traded, sum(line_revenue) AS revenue, unnest([0, 1, 2, 12]) AS months_on
    FROM sliced_sales
    GROUP BY selection_id, month_start
)
SELECT selection_id, year_month, sum(revenue) FILTER (months_on = 0) AS net_revenue,
       sum(revenue) FILTER (months_on = 12) AS net_revenue_ly,
       (coalesce(net_revenue, 0) - net_revenue_ly) / nullif(abs(net_revenue_ly), 0) AS revenue_yoy_pct,
       avg(revenue) FILTER (months_on <= 2) AS revenue_3m_moving_avg
FROM months
JOIN dim_date ON full_date = (traded + to_months(months_on))::DATE
JOIN slicer_selections USING (selection_id)
WHERE is_complete_month AND (coalesce(len(sale_years), 0) = 0 OR list_contains(sale_years, year))
GROUP BY selection_id, year_month
