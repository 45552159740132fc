-- The fact with all its dimensions spelled out.
SELECT invoice_no, invoice_line, invoice_ts, year_month, is_complete_month, stock_code, description, product_category,
       c.customer_label, c.country AS home_country, rfm_segment, s.country AS ship_country, s.region AS ship_region,
       quantity, line_revenue, is_return
FROM described_sales s
JOIN dim_customer c USING (customer_key)
LEFT JOIN customer_rfm USING (customer_key)
