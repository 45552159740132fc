-- The product dimension after the feed's votes, beside that of the loaded rows alone.
WITH votes AS (
    SELECT stock_code, nullif(trim(description, ' '), '') AS spelling, count(*) AS rows
    FROM staging_with_feed
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
), winners AS (
    SELECT stock_code, coalesce(spelling, 'Unknown') AS description,
           NOT regexp_matches(stock_code, '^[0-9]{5}') AS is_service_line,
           CASE WHEN NOT regexp_matches(stock_code, '^[0-9]{5}') THEN 'Service / Adjustment'
                WHEN spelling IS NULL THEN 'Uncategorised'
                ELSE (SELECT coalesce(arg_min(category, precedence), 'Other') FROM category_keywords
                      WHERE contains(lower(spelling), keyword)) END AS product_category
    FROM votes
    QUALIFY row_number() OVER (PARTITION BY stock_code
                               ORDER BY spelling IS NULL, rows DESC, length(spelling) DESC, spelling) = 1
)
SELECT row_number() OVER (ORDER BY p.product_key NULLS LAST, stock_code) AS product_key, stock_code, w.description,
       w.product_category, w.is_service_line, p.description AS previous_description,
       CASE WHEN p.description IS NULL THEN 'inserted'
            WHEN (p.description, p.product_category) = (w.description, w.product_category) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM winners w
LEFT JOIN dim_product p USING (stock_code)
