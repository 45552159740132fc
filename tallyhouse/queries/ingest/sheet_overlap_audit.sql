-- The lines that each two sheets have in common.
WITH sheet_lines AS (
    SELECT DISTINCT source_sheet, invoice_ts, quantity::DECIMAL(20, 0) * unit_price AS amount,
           row(upper(trim(invoice_no, ' ')), upper(trim(stock_code, ' ')), invoice_ts, quantity, unit_price,
               customer_id) AS line
    FROM invoice_lines
)
SELECT a.source_sheet AS sheet_a, b.source_sheet AS sheet_b, count(*) AS shared_lines,
       min(a.invoice_ts)::DATE AS from_date, max(a.invoice_ts)::DATE AS to_date,
       coalesce(sum(a.amount), 0)::DECIMAL(24, 4) AS shared_revenue
FROM sheet_lines a
JOIN sheet_lines b ON a.line IS NOT DISTINCT FROM b.line AND a.source_sheet < b.source_sheet
GROUP BY ALL
