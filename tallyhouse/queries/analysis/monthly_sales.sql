-- Each trading month against the rows before it.
WITH months AS (
    SELECT year_month, month_start, year, month, round(sum(line_revenue), 2) AS net_revenue,
           count(DISTINCT sale_invoice) AS orders, count(DISTINCT known_customer) AS active_customers,
           count(DISTINCT new_customer) AS new_customers, active_customers - new_customers AS returning_customers,
           sum(quantity)::BIGINT AS net_units, row_number() OVER (ORDER BY month_start) AS place
    FROM described_sales
    GROUP BY year_month, month_start, year, month
)
SELECT m.* EXCLUDE (place), round((m.net_revenue / nullif(m.orders, 0))::DECIMAL(38, 8), 2) AS avg_order_value,
       p.net_revenue AS prev_month_revenue,
       round((100 * (m.net_revenue - p.net_revenue) / nullif(abs(p.net_revenue), 0))::DECIMAL(38, 8), 2)
           AS mom_growth_pct,
       y.net_revenue AS prev_year_revenue,
       round((100 * (m.net_revenue - y.net_revenue) / nullif(abs(y.net_revenue), 0))::DECIMAL(38, 8), 2)
           AS yoy_growth_pct,
       (SELECT round(avg(net_revenue)::DECIMAL(38, 6), 2) FROM months WHERE place BETWEEN m.place - 2 AND m.place)
           AS revenue_3mo_moving_avg,
       (SELECT sum(net_revenue) FROM months WHERE year = m.year AND place <= m.place) AS revenue_ytd
FROM months m
LEFT JOIN months p ON p.place = m.place - 1
LEFT JOIN months y ON y.place = m.place - 12
