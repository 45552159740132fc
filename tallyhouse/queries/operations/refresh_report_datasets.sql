-- The rows and revenue of each data set of the report.
SELECT 'overview' AS page, 'overview_cards' AS dataset, count(*) AS row_count, sum(net_revenue) AS net_revenue_total
FROM overview_cards
UNION ALL SELECT 'overview', 'monthly_revenue_trend', count(*), sum(net_revenue) FROM monthly_revenue_trend
UNION ALL SELECT 'overview', 'revenue_by_country', count(*), sum(net_revenue) FROM revenue_by_country
UNION ALL SELECT 'overview', 'yoy_by_month', count(*), sum(net_revenue) FROM yoy_by_month
UNION ALL SELECT 'overview', 'top_products', count(*), sum(net_revenue) FROM top_products
UNION ALL SELECT 'products', 'product_cards', count(*), NULL FROM product_cards
UNION ALL SELECT 'products', 'product_matrix', count(*), sum(net_revenue) FROM product_matrix
UNION ALL SELECT 'products', 'units_vs_revenue', count(*), sum(net_revenue) FROM units_vs_revenue
UNION ALL SELECT 'customers', 'customer_cards', count(*), NULL FROM customer_cards
UNION ALL SELECT 'customers', 'new_vs_returning', count(*), NULL FROM new_vs_returning
UNION ALL SELECT 'customers', 'revenue_by_segment', count(*), sum(net_revenue) FROM revenue_by_segment
UNION ALL SELECT 'customers', 'recency_vs_value', count(*), NULL FROM recency_vs_value
UNION ALL SELECT 'customers', 'cohort_matrix', count(*), NULL FROM cohort_matrix
UNION ALL SELECT 'shared', 'slicer_values', count(*), NULL FROM slicer_values
UNION ALL SELECT 'shared', 'revenue_by_category', count(*), sum(net_revenue) FROM revenue_by_category
