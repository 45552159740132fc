-- The headline figures in one row.
SELECT round(sum(line_revenue), 2) AS net_revenue, count(DISTINCT sale_invoice) AS total_orders,
       count(DISTINCT return_invoice) AS return_invoices, count(DISTINCT known_customer) AS active_customers,
       count(DISTINCT stock_code) AS products_sold, sum(quantity)::BIGINT AS net_units,
       round((sum(line_revenue) / nullif(total_orders, 0))::DECIMAL(38, 8), 2) AS avg_order_value,
       round((100 * abs(sum(returned)) / sum(sold))::DECIMAL(38, 8), 2) AS return_rate_pct,
       min(full_date) AS first_sale_date, max(full_date) AS last_sale_date
FROM described_sales
