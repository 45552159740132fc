-- The feed's loadable lines by day.
SELECT invoice_ts::DATE AS full_date, count(*) AS lines, sum(line_revenue) AS net_revenue,
       sum(quantity)::BIGINT AS net_units, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT nullif(customer_id, -1)) AS active_customers
FROM stream_clean_lines
GROUP BY ALL
