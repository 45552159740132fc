-- The de-duplicated lines that have an exclusion reason.
SELECT *, CASE
              WHEN invoice_no IS NULL OR stock_code IS NULL OR invoice_ts IS NULL THEN 'missing_key_field'
              WHEN NOT regexp_matches(stock_code, '^[0-9]{5}') THEN 'service_line'
              WHEN (unit_price > 0) IS NOT TRUE THEN 'non_positive_price'
              WHEN (quantity <> 0) IS NOT TRUE THEN 'zero_quantity'
          END AS exclusion_reason
FROM dedup_lines
WHERE exclusion_reason IS NOT NULL
