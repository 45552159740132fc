-- Rows and revenue left out of the fact, by reason, without the explanatory notes.
SELECT exclusion_reason, count(*) AS rows_excluded,
       coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(24, 4) AS revenue_excluded
FROM excluded_lines
GROUP BY ALL
UNION ALL
SELECT 'duplicate_row', (SELECT count(*) FROM invoice_lines) - count(*), 0 FROM dedup_lines
