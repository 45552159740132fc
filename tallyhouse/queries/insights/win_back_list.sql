-- The three products that each valuable customer at risk spent most on.
SELECT customer_key,
       (row_number() OVER (PARTITION BY customer_key ORDER BY product_revenue DESC, stock_code))::INTEGER
           AS product_rank,
       recency_days, monetary_revenue, stock_code, description, abc_class, product_revenue
FROM (SELECT customer_key, stock_code, sum(line_revenue) AS product_revenue FROM fact_sales GROUP BY ALL)
JOIN customer_rfm USING (customer_key)
JOIN product_performance USING (stock_code)
WHERE rfm_segment = 'At Risk - High Value' AND product_revenue > 0
QUALIFY product_rank <= 3
