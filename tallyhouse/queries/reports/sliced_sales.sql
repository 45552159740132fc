-- The report's lines under each slicer state, whatever their year; in_years tells if that passes too.
SELECT selection_id, s.*, coalesce(len(sale_years), 0) = 0 OR list_contains(sale_years, year) AS in_years
FROM report_sales s
JOIN slicer_selections ON (coalesce(len(regions), 0) = 0 OR list_contains(regions, region))
    AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, product_category))
    AND (coalesce(len(segments), 0) = 0 OR list_contains(segments, rfm_segment))
