-- Mean retention by months since the first purchase.
SELECT months_since, count(*) AS cohorts, avg(retention_pct) AS avg_retention_pct FROM cohort_retention GROUP BY ALL
