-- Each country's mean revenue over the 7 and 30 calendar days up to each day.
WITH days AS (
    SELECT country, full_date, sum(line_revenue) AS net_revenue FROM described_sales GROUP BY ALL
), grid AS (
    SELECT country, unnest((SELECT list(full_date) FROM dim_date)) AS full_date FROM days GROUP BY country
)
SELECT country, full_date, net_revenue,
       avg(coalesce(net_revenue, 0)) OVER (by_day ROWS 6 PRECEDING) AS revenue_7d_moving_avg,
       avg(coalesce(net_revenue, 0)) OVER (by_day ROWS 29 PRECEDING) AS revenue_30d_moving_avg
FROM grid
LEFT JOIN days USING (country, full_date)
WINDOW by_day AS (PARTITION BY country ORDER BY full_date)
