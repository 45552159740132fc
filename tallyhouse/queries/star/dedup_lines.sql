-- The winning copy of every invoice line.
WITH copies AS (
    SELECT upper(trim(invoice_no, ' ')) AS invoice_no, upper(trim(stock_code, ' ')) AS stock_code,
           invoice_ts, quantity, unit_price, customer_id, country, source_sheet
    FROM invoice_lines
)
SELECT * FROM copies
QUALIFY row_number() OVER (PARTITION BY invoice_no, stock_code, invoice_ts, quantity, unit_price, customer_id
                           ORDER BY source_sheet NULLS LAST, country NULLS LAST) = 1
