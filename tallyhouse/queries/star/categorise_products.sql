-- Each stock code's category and the number of keyword groups that match it.
SELECT stock_code, product_category, groups_matched FROM described_products
