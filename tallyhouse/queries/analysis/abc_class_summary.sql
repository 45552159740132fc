-- Products and revenue per ABC class.
SELECT abc_class, count(*) AS products, sum(p.net_revenue) AS net_revenue,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 8), 2) AS product_share_pct,
       round((100 * sum(p.net_revenue) / nullif(sum(sum(p.net_revenue)) OVER (), 0))::DECIMAL(38, 8), 2)
           AS revenue_share_pct
FROM product_performance p
GROUP BY abc_class
