-- The verdict on a rebuild with the feed. Only the checks that a sound build can fail are listed.
WITH figures AS (
    SELECT count(*) AS candidate_fact_rows,
           (SELECT count(*) FROM lines_with_feed WHERE country IS NULL) AS lost_rows,
           (SELECT count(*) FROM (SELECT count(*) AS copies FROM fact_with_feed
                                  GROUP BY invoice_no, stock_code, invoice_ts, quantity, unit_price)
            WHERE copies > 1) AS repeated_keys,
           (SELECT count(invoice_ts) FROM staging_with_feed) AS dated_rows,
           date_diff('month', min(invoice_ts), max(invoice_ts)) + 1 - count(DISTINCT year_month) AS missing_months,
           count(*) FILTER (customer_key = -1) AS guest_lines,
           abs(sum(line_revenue) FILTER (is_return)) / sum(line_revenue) FILTER (NOT is_return) AS return_rate,
           count(DISTINCT year(invoice_ts)) AS years
    FROM fact_with_feed
), judged AS (
    SELECT *, concat_ws(',', if(lost_rows = 0, NULL, 1), if(repeated_keys = 0, NULL, 2), if(dated_rows > 0, NULL, 3),
                        if(missing_months = 0, NULL, 4), if(guest_lines > 0, NULL, 7),
                        if(return_rate <= 0.25, NULL, 9), if(years >= 2, NULL, 11)) AS failed_checks
    FROM figures
)
SELECT candidate_fact_rows, len(regexp_extract_all(failed_checks, '\d+'))::INTEGER AS failed_count, failed_checks,
       lost_rows, repeated_keys, failed_checks = '' AS published,
       if(published, candidate_fact_rows, (SELECT count(*) FROM fact_sales)) AS served_fact_rows
FROM judged
