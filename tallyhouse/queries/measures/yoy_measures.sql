-- Each line counts in its own quarter, and as last year's in the quarter a year on.
WITH counted AS (
    SELECT *, unnest([0, 1]) AS years_on FROM described_sales
), quarters AS (
    SELECT (year + years_on) || '-' || quarter_name AS year_quarter, product_category,
           sum(line_revenue) FILTER (years_on = 0) AS net_revenue,
           sum(line_revenue) FILTER (years_on = 1) AS net_revenue_ly,
           nullif(count(DISTINCT sale_invoice) FILTER (years_on = 0), 0) AS total_orders,
           nullif(count(DISTINCT sale_invoice) FILTER (years_on = 1), 0) AS orders_ly
    FROM counted
    WHERE year + years_on IN (SELECT year FROM dim_date)
    GROUP BY ALL
)
SELECT year_quarter, product_category, net_revenue, net_revenue_ly,
       coalesce(net_revenue, 0) - net_revenue_ly AS revenue_yoy,
       revenue_yoy / nullif(abs(net_revenue_ly), 0) AS revenue_yoy_pct,
       total_orders, orders_ly, (coalesce(total_orders, 0) - orders_ly) / orders_ly AS orders_yoy_pct
FROM quarters
