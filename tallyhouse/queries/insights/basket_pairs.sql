-- Pairs of products in at least five baskets.
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets_both, a.baskets_with_item AS baskets_a,
       b.baskets_with_item AS baskets_b, baskets_both / baskets_a AS confidence_a_to_b,
       baskets_both / baskets_b AS confidence_b_to_a,
       confidence_a_to_b * (SELECT count(DISTINCT invoice_no) FROM basket_items) / baskets_b AS lift
FROM basket_items a
JOIN basket_items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY code_a, code_b, baskets_a, baskets_b
HAVING baskets_both >= 5
