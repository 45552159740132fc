-- The winning copy of each line of either table that has no exclusion reason.
SELECT invoice_no, stock_code, invoice_ts, quantity, unit_price, customer_id,
       (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(14, 4) AS line_revenue,
       first(country ORDER BY source_sheet NULLS LAST, country NULLS LAST) AS country,
       min(source_sheet) AS source_sheet, count(*) AS copies
FROM staging_with_feed
WHERE invoice_no IS NOT NULL AND invoice_ts IS NOT NULL AND regexp_matches(stock_code, '^[0-9]{5}')
    AND unit_price > 0 AND quantity <> 0
GROUP BY ALL
