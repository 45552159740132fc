-- Each region's revenue up to each day of the complete months of the last two years.
WITH selected AS (
    SELECT full_date FROM dim_date WHERE is_complete_month AND year + 1 >= (SELECT max(year) FROM dim_date)
), days AS (
    SELECT region, full_date AS traded, sum(line_revenue) AS revenue
    FROM described_sales
    JOIN selected USING (full_date)
    GROUP BY ALL
)
SELECT region, full_date, sum(revenue) FILTER (traded = full_date) AS net_revenue, sum(revenue) AS running_total_revenue
FROM selected
JOIN days ON traded <= full_date
GROUP BY ALL
