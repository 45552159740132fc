-- The monthly figures without and with the feed.
WITH restated AS (
    SELECT year_month, round(sum(line_revenue), 2) AS net_revenue,
           count(DISTINCT invoice_no) FILTER (NOT is_return) AS orders,
           count(DISTINCT nullif(customer_key, -1)) AS active_customers,
           count(DISTINCT customer_key) FILTER (is_first_order) AS new_customers
    FROM fact_with_feed
    GROUP BY ALL
)
SELECT year_month, b.net_revenue AS net_revenue_before, a.net_revenue AS net_revenue_after,
       b.orders AS orders_before, a.orders AS orders_after,
       b.active_customers AS active_customers_before, a.active_customers AS active_customers_after,
       b.new_customers AS new_customers_before, a.new_customers AS new_customers_after,
       CASE WHEN b.orders IS NULL THEN 'inserted'
            WHEN a.orders IS NULL THEN 'deleted'
            WHEN (b.net_revenue, b.orders, b.active_customers, b.new_customers)
                = (a.net_revenue, a.orders, a.active_customers, a.new_customers) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM monthly_sales b
FULL JOIN restated a USING (year_month)
