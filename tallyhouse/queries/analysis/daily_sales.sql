-- Every day from the first sale to the last, with means over the days up to it.
WITH days AS (
    SELECT full_date, day_short, is_weekend, round(coalesce(sum(line_revenue), 0), 2) AS net_revenue,
           count(DISTINCT invoice_no) AS orders
    FROM dim_date
    LEFT JOIN fact_sales USING (date_key)
    WHERE date_key BETWEEN (SELECT min(date_key) FROM fact_sales) AND (SELECT max(date_key) FROM fact_sales)
    GROUP BY ALL
)
SELECT d.*,
       round(avg(if(e.full_date > d.full_date - 7, e.net_revenue, NULL))::DECIMAL(38, 6), 2) AS revenue_7d_moving_avg,
       round(avg(e.net_revenue)::DECIMAL(38, 6), 2) AS revenue_30d_moving_avg
FROM days d
JOIN days e ON e.full_date BETWEEN d.full_date - 29 AND d.full_date
GROUP BY ALL
