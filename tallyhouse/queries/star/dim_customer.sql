-- The customers with their commonest countries, and the guest member.
WITH homes AS (
    SELECT customer_id, country AS country_name
    FROM invoice_lines
    WHERE customer_id <> -1 AND country IS NOT NULL
    GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
)
SELECT customer_id AS customer_key, customer_id, 'Customer ' || customer_id AS customer_label, country_key,
       true AS is_known_customer, country_clean AS country, region
FROM homes
JOIN dim_country USING (country_name)
UNION ALL BY NAME
SELECT -1 AS customer_key, 'Guest / Unknown' AS customer_label, false AS is_known_customer
