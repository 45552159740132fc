-- The customers as analysts see them, with their home countries spelled out.
SELECT * EXCLUDE (country_key) FROM dim_customer
