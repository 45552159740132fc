-- The feed's rows by day of delivery.
SELECT received_at::DATE AS received_date, count(*) AS rows_loaded, min(invoice_ts)::DATE AS from_date,
       max(invoice_ts)::DATE AS to_date, count(*) - count(customer_id) AS missing_customer_id,
       count(*) - count(invoice_ts) AS undated_rows,
       count(*) FILTER (invoice_ts::DATE + 9 < received_at::DATE) AS late_rows
FROM feed_lines
GROUP BY ALL
