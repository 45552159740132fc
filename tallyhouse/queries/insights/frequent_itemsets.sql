-- Sets of products in at least 20 baskets and 0.2% of all, grown one code at a time.
WITH RECURSIVE totals AS (
    SELECT count(DISTINCT invoice_no) AS all_baskets, greatest(20, all_baskets / 500) AS needed FROM basket_items
), frequent(codes, invoices) AS (
    SELECT [stock_code], list(invoice_no) FROM basket_items
    GROUP BY stock_code HAVING count(*) >= (SELECT needed FROM totals)
    UNION ALL
    SELECT codes || [stock_code], list(invoice_no)
    FROM (SELECT codes, unnest(invoices) AS invoice_no FROM frequent)
    JOIN basket_items USING (invoice_no)
    WHERE stock_code > codes[-1]
    GROUP BY codes, stock_code HAVING count(*) >= (SELECT needed FROM totals)
)
SELECT array_to_string(codes, '|') AS itemset, len(codes)::INTEGER AS item_count, len(invoices) AS baskets,
       len(invoices) / (SELECT all_baskets FROM totals) AS support
FROM frequent
WHERE len(codes) > 1
