-- Sales against returns by month and category.
SELECT year_month, month_start, product_category, round(sum(sold), 2) AS gross_revenue,
       round(abs(sum(returned)), 2) AS returned_revenue, round(sum(line_revenue), 2) AS net_revenue,
       count(DISTINCT return_invoice) AS return_invoices,
       round((100 * abs(sum(returned)) / sum(sold))::DECIMAL(38, 8), 2) AS return_rate_pct
FROM described_sales
GROUP BY ALL
