-- Revenue, orders, share and rank per ship-to country as spelled.
SELECT country_key, country, iso2, region, is_domestic, round(sum(line_revenue), 2) AS net_revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT known_customer) AS active_customers,
       sum(quantity)::BIGINT AS net_units, round((sum(line_revenue) / orders)::DECIMAL(38, 8), 2) AS avg_order_value,
       round((100 * sum(line_revenue) / (SELECT nullif(sum(line_revenue), 0) FROM fact_sales))::DECIMAL(38, 8), 2)
           AS revenue_share_pct,
       rank() OVER (ORDER BY sum(line_revenue) DESC) AS revenue_rank
FROM described_sales
GROUP BY country_key, country, iso2, region, is_domestic
