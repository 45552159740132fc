-- Regions and countries with subtotals.
SELECT ['country', 'region', 'total'][1 + grouping(region) + grouping(country)] AS level, region, country,
       sum(line_revenue) AS net_revenue, nullif(count(DISTINCT sale_invoice), 0) AS total_orders,
       nullif(count(DISTINCT known_customer), 0) AS active_customers,
       net_revenue / (SELECT nullif(sum(line_revenue), 0) FROM fact_sales) AS share_of_total
FROM described_sales
GROUP BY ROLLUP (region, country)
