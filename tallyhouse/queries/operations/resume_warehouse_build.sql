-- The fact of an unbroken build by month and category.
SELECT year_month, product_category, count(*) AS fact_rows, sum(line_revenue) AS net_revenue,
       count(new_customer) AS first_order_rows, count(*) - count(known_customer) AS guest_rows
FROM described_sales
GROUP BY ALL
