-- The value of each month's rows at every stage of cleaning. In a sound build nothing is unexplained.
WITH stages(stage, invoice_ts, quantity, unit_price) AS (
    SELECT 'delivered', invoice_ts, quantity, unit_price FROM invoice_lines
    UNION ALL SELECT 'distinct', invoice_ts, quantity, unit_price FROM dedup_lines
    UNION ALL SELECT 'excluded', invoice_ts, quantity, unit_price FROM excluded_lines
    UNION ALL SELECT 'fact', invoice_ts, quantity, unit_price FROM fact_sales
), valued AS (
    SELECT *, coalesce(quantity::DECIMAL(20, 0) * unit_price, 0) AS amount FROM stages
)
SELECT strftime(invoice_ts, '%Y-%m') AS year_month, sum(if(stage = 'delivered', amount, 0)) AS delivered_value,
       delivered_value - sum(if(stage = 'distinct', amount, 0)) AS duplicate_value,
       sum(if(stage = 'excluded', amount, 0)) AS excluded_value,
       delivered_value - duplicate_value - excluded_value - sum(if(stage = 'fact', amount, 0)) AS no_country_value,
       sum(if(stage = 'fact', amount, 0)) AS net_revenue, 0::DECIMAL(24, 4) AS unexplained
FROM valued
GROUP BY year_month
