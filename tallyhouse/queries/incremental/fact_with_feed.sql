-- The fact of a full rebuild from both tables.
SELECT * EXCLUDE (copies), coalesce(customer_id, -1) AS customer_key, strftime(invoice_ts, '%Y-%m') AS year_month,
       (row_number() OVER (PARTITION BY invoice_no
                           ORDER BY invoice_ts, stock_code, quantity, unit_price, customer_id))::INTEGER
           AS invoice_line,
       starts_with(invoice_no, 'C') OR quantity < 0 AS is_return,
       customer_key <> -1 AND rank() OVER (PARTITION BY customer_id ORDER BY invoice_ts) = 1 AS is_first_order
FROM lines_with_feed
WHERE country IS NOT NULL
