-- The de-duplicated lines that are sales or returns of a product and have a country.
SELECT row_number() OVER (ORDER BY invoice_no, invoice_ts, stock_code, quantity, unit_price, customer_id) AS sale_key,
       invoice_no,
       (row_number() OVER (PARTITION BY invoice_no
                           ORDER BY invoice_ts, stock_code, quantity, unit_price, customer_id))::INTEGER
           AS invoice_line,
       strftime(invoice_ts, '%Y%m%d')::INTEGER AS date_key, invoice_ts, product_key, stock_code,
       coalesce(customer_id, -1) AS customer_key, country_key, quantity, unit_price,
       (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(14, 4) AS line_revenue,
       starts_with(invoice_no, 'C') OR quantity < 0 AS is_return,
       customer_key <> -1 AND rank() OVER (PARTITION BY customer_id ORDER BY invoice_ts) = 1 AS is_first_order
FROM dedup_lines
JOIN dim_product USING (stock_code)
JOIN dim_country ON country_name = country
WHERE invoice_no IS NOT NULL AND invoice_ts IS NOT NULL AND NOT is_service_line AND unit_price > 0 AND quantity <> 0
