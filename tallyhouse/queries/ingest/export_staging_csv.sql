-- What is left of the invoice lines after a trip through CSV.
SELECT nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
       nullif(description, '') AS description, quantity, date_trunc('second', invoice_ts) AS invoice_ts,
       unit_price, customer_id, nullif(country, '') AS country, nullif(source_sheet, '') AS source_sheet
FROM invoice_lines
