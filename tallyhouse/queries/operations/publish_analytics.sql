-- The rows of each view, and whether a report tool imports it.
SELECT 'vw_dim_date' AS view_name, count(*) AS row_count, true AS imported FROM dim_date
UNION ALL SELECT 'vw_dim_product', count(*), true FROM dim_product WHERE NOT is_service_line
UNION ALL SELECT 'vw_dim_customer', count(*), true FROM dim_customer
UNION ALL SELECT 'vw_dim_country', count(*), true FROM dim_country
UNION ALL SELECT 'vw_fact_sales', count(*), true FROM fact_sales
UNION ALL SELECT 'vw_customer_rfm', count(*), true FROM customer_rfm
UNION ALL SELECT 'vw_cohort_retention', count(*), true FROM cohort_retention
UNION ALL SELECT 'vw_kpi_summary', count(*), false FROM kpi_summary
UNION ALL SELECT 'vw_monthly_sales', count(*), false FROM monthly_sales
UNION ALL SELECT 'vw_daily_sales', count(*), false FROM daily_sales
UNION ALL SELECT 'vw_product_performance', count(*), false FROM product_performance
UNION ALL SELECT 'vw_country_performance', count(*), false FROM country_performance
UNION ALL SELECT 'vw_returns_analysis', count(*), false FROM returns_analysis
UNION ALL SELECT 'vw_data_quality', count(*), false FROM data_quality_report
