-- The fact by month and kind of line.
SELECT strftime(invoice_ts, '%Y-%m') AS year_month, is_return, count(*) AS fact_rows,
       count(DISTINCT invoice_no) AS invoices, sum(line_revenue) AS net_revenue, min(invoice_ts) AS first_ts,
       max(invoice_ts) AS last_ts
FROM fact_sales
GROUP BY ALL
