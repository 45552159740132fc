-- The measures of scored customers by home region and segment.
SELECT region, rfm_segment, count(*) AS scored_customers,
       nullif(count(*) FILTER (frequency_orders > 1), 0) AS repeat_customers,
       repeat_customers / scored_customers AS repeat_rate, avg(recency_days) AS avg_recency_days,
       sum(monetary_revenue) AS customer_lifetime_value
FROM customer_rfm
GROUP BY region, rfm_segment
