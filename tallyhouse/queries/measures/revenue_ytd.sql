-- Each month and category's revenue since January, this year and last.
WITH months AS (
    SELECT year, month, product_category, sum(line_revenue) AS revenue FROM described_sales GROUP BY ALL
)
SELECT c.year_month, product_category, sum(revenue) FILTER (m.year = c.year AND m.month = c.month) AS net_revenue,
       sum(revenue) FILTER (m.year = c.year) AS revenue_ytd, sum(revenue) FILTER (m.year < c.year) AS revenue_ytd_ly
FROM dim_date c
JOIN months m ON c.year - m.year IN (0, 1) AND m.month <= c.month
WHERE c.day_of_month = 1
GROUP BY ALL
