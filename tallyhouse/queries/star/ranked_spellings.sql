-- Each code's descriptions in the order of the vote.
SELECT upper(trim(stock_code, ' ')) AS code, trim(description, ' ') AS spelling, count(*) AS line_count,
       min(invoice_ts) AS first_seen, max(invoice_ts) AS last_seen,
       row_number() OVER (PARTITION BY code ORDER BY line_count DESC, length(spelling) DESC, spelling) AS place
FROM invoice_lines
WHERE code IS NOT NULL AND spelling <> ''
GROUP BY code, spelling
