-- The fact lines as analysts see them.
SELECT * FROM fact_sales
