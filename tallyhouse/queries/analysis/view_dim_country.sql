-- The ship-to countries as analysts see them, under their display names.
SELECT * EXCLUDE (country_name) RENAME (country_clean AS country) FROM dim_country
