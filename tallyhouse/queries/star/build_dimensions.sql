-- The members of all four dimensions.
SELECT 'date' AS dimension, full_date::VARCHAR AS member, year_month AS label, date_key::BIGINT AS member_key
FROM dim_date
UNION ALL SELECT 'country', country_name, country_clean, country_key FROM dim_country
UNION ALL SELECT 'product', stock_code, description, product_key FROM dim_product
UNION ALL SELECT 'customer', customer_key::VARCHAR, customer_label, customer_key FROM dim_customer
