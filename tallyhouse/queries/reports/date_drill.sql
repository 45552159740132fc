-- Every line counts in five periods, each of which is known by its path from the year down.
WITH counted AS (
    SELECT line_revenue, sale_invoice, known_customer,
           unnest(['total', 'year', 'quarter', 'month', 'date']) AS level,
           unnest(['all', year::VARCHAR, year_quarter, year_month, full_date::VARCHAR]) AS period,
           unnest(['All', year::VARCHAR, quarter_name, month_short, full_date::VARCHAR]) AS label,
           [year, quarter, month, day_of_month][:unnest([0, 1, 2, 3, 4])] AS path
    FROM described_sales
    UNION ALL BY NAME
    SELECT 'total' AS level, 'all' AS period, 'All' AS label, [] AS path
)
SELECT level, period, label, (row_number() OVER (ORDER BY path))::INTEGER AS sort_order,
       sum(line_revenue) AS net_revenue, nullif(count(DISTINCT sale_invoice), 0) AS total_orders,
       nullif(count(DISTINCT known_customer), 0) AS active_customers, net_revenue / total_orders AS avg_order_value
FROM counted
GROUP BY level, period, label, path
