-- The fact lines beside their date, product and ship-to attributes, with values that are null unless they count.
SELECT * EXCLUDE (country_clean), country_clean AS country,
       if(is_return, NULL, line_revenue) AS sold, if(is_return, line_revenue, NULL) AS returned,
       if(is_return, NULL, invoice_no) AS sale_invoice, if(is_return, invoice_no, NULL) AS return_invoice,
       nullif(customer_key, -1) AS known_customer, if(is_first_order, customer_key, NULL) AS new_customer
FROM fact_sales
JOIN dim_date USING (date_key)
JOIN dim_product USING (product_key, stock_code)
JOIN dim_country USING (country_key)
