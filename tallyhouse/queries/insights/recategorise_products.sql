-- Each product's category under the replacement rules.
SELECT stock_code, product_category AS old_category,
       coalesce(arg_min(category, r.rule_id), if(product_category = 'Uncategorised', product_category, 'Other'))
           AS new_category,
       min(r.rule_id) AS rule_id,
       (SELECT sum(line_revenue) FROM fact_sales f WHERE f.stock_code = p.stock_code) AS net_revenue
FROM dim_product p
LEFT JOIN category_rules r ON contains(if(product_category = 'Uncategorised', NULL, upper(description)), upper(keyword))
WHERE NOT is_service_line
GROUP BY stock_code, product_category
