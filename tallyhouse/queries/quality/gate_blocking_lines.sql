-- The otherwise sound lines of both tables that have no country, or twins under other customers.
SELECT invoice_no, stock_code, invoice_ts, quantity, unit_price, customer_id, country, source_sheet, copies,
       if(country IS NULL, 'no_country', 'several_customers') AS problem
FROM lines_with_feed
QUALIFY country IS NULL
    OR count(country) OVER (PARTITION BY invoice_no, stock_code, invoice_ts, quantity, unit_price) > 1
