-- Customers by their segments 365 days ago and now.
WITH customers AS (
    SELECT customer_key,
           sum(if(invoice_ts::DATE + 365 > (SELECT max(invoice_ts)::DATE FROM fact_sales), line_revenue, 0)) AS spent
    FROM fact_sales
    WHERE customer_key <> -1
    GROUP BY customer_key
)
SELECT coalesce(b.rfm_segment, 'Unscored') AS segment_before, coalesce(n.rfm_segment, 'Unscored') AS segment_now,
       count(*) AS customers, sum(spent) AS revenue_since
FROM customers
LEFT JOIN (SELECT * FROM rfm_history WHERE days_back = 365) b USING (customer_key)
LEFT JOIN customer_rfm n USING (customer_key)
GROUP BY ALL
