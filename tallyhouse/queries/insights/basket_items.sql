-- The distinct products on each invoice's sale lines.
SELECT invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets_with_item
FROM fact_sales
WHERE NOT is_return
GROUP BY invoice_no, stock_code
