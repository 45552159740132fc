-- The calendar as analysts see it.
SELECT * FROM dim_date
