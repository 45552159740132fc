-- Every day of the years that the invoice lines touch.
WITH days AS (
    SELECT unnest(generate_series(date_trunc('year', min(invoice_ts)),
                                  make_date(year(max(invoice_ts)), 12, 31), INTERVAL 1 DAY))::DATE AS d,
           max(invoice_ts)::DATE AS last_date
    FROM invoice_lines
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date, year(d)::INTEGER AS year,
       quarter(d)::INTEGER AS quarter, 'Q' || quarter(d) AS quarter_name,
       strftime(d, '%Y-Q') || quarter(d) AS year_quarter, month(d)::INTEGER AS month, monthname(d) AS month_name,
       strftime(d, '%b') AS month_short, strftime(d, '%Y-%m') AS year_month,
       date_trunc('month', d)::DATE AS month_start, last_day(d) AS month_end, day(d)::INTEGER AS day_of_month,
       isodow(d)::INTEGER AS day_of_week, dayname(d) AS day_name, strftime(d, '%a') AS day_short,
       week(d)::INTEGER AS week_of_year, dayofyear(d)::INTEGER AS day_of_year, isodow(d) > 5 AS is_weekend,
       last_day(d) <= last_date AS is_complete_month
FROM days
