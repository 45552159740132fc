-- Each month and region against last year's whole month and, if unfinished, against its same days.
WITH counted AS (
    SELECT *, max(full_date) OVER () AS cutoff, unnest([0, 1]) AS years_on FROM described_sales
), shifted AS (
    SELECT *, (month_start + to_years(years_on))::DATE AS shown, last_day(shown) > cutoff AS is_partial FROM counted
)
SELECT strftime(shown, '%Y-%m') AS year_month, region, is_partial,
       sum(line_revenue) FILTER (years_on = 0) AS net_revenue,
       sum(line_revenue) FILTER (years_on = 1) AS net_revenue_ly,
       sum(line_revenue) FILTER (years_on = 1 AND NOT (is_partial AND day_of_month > day(cutoff)))
           AS aligned_revenue_ly,
       (coalesce(net_revenue, 0) - net_revenue_ly) / nullif(abs(net_revenue_ly), 0) AS revenue_yoy_pct,
       (coalesce(net_revenue, 0) - aligned_revenue_ly) / nullif(abs(aligned_revenue_ly), 0) AS like_for_like_pct
FROM shifted
WHERE shown <= cutoff
GROUP BY shown, region, is_partial
