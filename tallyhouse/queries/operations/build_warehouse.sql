-- The rows of each table of a build, and the verdict of its checks.
WITH counts(table_name, row_count) AS (
    SELECT 'staging', count(*) FROM invoice_lines
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_country', count(*) FROM dim_country
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
    UNION ALL SELECT 'fact_sales_exclusions', count(*) FROM exclusion_ledger
), judged AS (
    SELECT *, (SELECT count(*)::INTEGER FROM data_quality_report WHERE status = 'FAIL') AS failed_checks FROM counts
)
SELECT *, failed_checks = 0 AS published FROM judged
