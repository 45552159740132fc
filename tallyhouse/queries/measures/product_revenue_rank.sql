-- Descriptions ranked densely by revenue within each year and region.
SELECT year, region, description, sum(line_revenue) AS net_revenue,
       dense_rank() OVER (PARTITION BY year, region ORDER BY net_revenue DESC) AS product_revenue_rank
FROM described_sales
GROUP BY year, region, description
