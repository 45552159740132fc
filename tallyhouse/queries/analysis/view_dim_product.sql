-- The products as analysts see them, without service codes.
SELECT * EXCLUDE (is_service_line) FROM dim_product WHERE NOT is_service_line
