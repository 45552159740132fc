-- Each customer's commonest country with and without the feed's votes.
WITH votes AS (
    SELECT customer_id, country, count(*) AS all_rows, count(*) FILTER (NOT is_fed) AS loaded_rows
    FROM staging_with_feed
    WHERE customer_id <> -1 AND country IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id AS customer_key, 'Customer ' || customer_id AS customer_label,
       first(country ORDER BY all_rows DESC, country) AS home_country,
       first(country ORDER BY loaded_rows DESC, country) FILTER (loaded_rows > 0) AS previous_home_country,
       CASE WHEN previous_home_country IS NULL THEN 'inserted'
            WHEN previous_home_country = home_country THEN 'unchanged' ELSE 'updated' END AS change
FROM votes
GROUP BY customer_id
UNION ALL
SELECT -1, 'Guest / Unknown', NULL, NULL, 'unchanged'
