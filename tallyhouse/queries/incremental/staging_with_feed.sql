-- The loaded rows and those of the feed, with normalised codes.
SELECT upper(trim(invoice_no, ' ')) AS invoice_no, upper(trim(stock_code, ' ')) AS stock_code,
       * EXCLUDE (invoice_no, stock_code)
FROM (SELECT *, false AS is_fed FROM invoice_lines UNION ALL SELECT * EXCLUDE (received_at), true FROM feed_lines)
