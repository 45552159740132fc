-- Every stock code with its description and the keyword groups that it matches.
SELECT code AS stock_code, coalesce(spelling, 'Unknown') AS description,
       NOT regexp_matches(code, '^[0-9]{5}') AS is_service_line, count(DISTINCT precedence)::INTEGER AS groups_matched,
       CASE WHEN is_service_line THEN 'Service / Adjustment'
            WHEN spelling IS NULL THEN 'Uncategorised'
            ELSE coalesce(arg_min(category, precedence), 'Other') END AS product_category
FROM (SELECT DISTINCT upper(trim(stock_code, ' ')) AS code FROM invoice_lines WHERE stock_code IS NOT NULL)
LEFT JOIN (SELECT code, spelling FROM ranked_spellings WHERE place = 1) USING (code)
LEFT JOIN category_keywords ON contains(lower(spelling), keyword)
GROUP BY code, spelling
