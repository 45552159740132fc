-- The distinct lines of the feed, each with what becomes of it.
WITH lines AS (
    SELECT DISTINCT upper(trim(invoice_no, ' ')) AS invoice_no, upper(trim(stock_code, ' ')) AS stock_code,
           invoice_ts, quantity, unit_price, customer_id
    FROM feed_lines
)
SELECT *, quantity::DECIMAL(20, 0) * unit_price AS amount,
       CASE WHEN invoice_no IS NULL OR stock_code IS NULL OR invoice_ts IS NULL THEN 'missing_key_field'
            WHEN NOT regexp_matches(stock_code, '^[0-9]{5}') THEN 'service_line'
            WHEN (unit_price > 0) IS NOT TRUE THEN 'non_positive_price'
            ELSE if(quantity <> 0, 'kept', 'zero_quantity') END AS outcome
FROM lines
