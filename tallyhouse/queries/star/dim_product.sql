-- The stock codes, keyed in code order.
SELECT row_number() OVER (ORDER BY stock_code) AS product_key, stock_code, description, product_category,
       is_service_line
FROM described_products
