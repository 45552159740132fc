-- Customers and revenue per segment.
SELECT rfm_segment, count(*) AS customers, sum(monetary_revenue) AS revenue,
       round((100 * customers / sum(customers) OVER ())::DECIMAL(38, 8), 2) AS customer_share_pct,
       round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 8), 2) AS revenue_share_pct
FROM customer_rfm
GROUP BY rfm_segment
