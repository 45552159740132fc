-- Each return line with the latest sale line of its customer and product that is not after it.
SELECT r.invoice_no, r.invoice_line, r.customer_key, r.stock_code, r.quantity, s.invoice_no AS sale_invoice_no,
       s.invoice_line AS sale_invoice_line, s.quantity AS sale_quantity,
       (r.invoice_ts::DATE - s.invoice_ts::DATE)::INTEGER AS days_to_return
FROM fact_sales r
LEFT JOIN (SELECT * FROM fact_sales WHERE NOT is_return AND customer_key <> -1) s
    ON s.customer_key = r.customer_key AND s.stock_code = r.stock_code AND s.invoice_ts <= r.invoice_ts
WHERE r.is_return
QUALIFY row_number() OVER (PARTITION BY r.sale_key
                           ORDER BY s.invoice_ts DESC, s.invoice_no DESC, s.invoice_line DESC) = 1
