-- Text rows typed as staging rows, with the names of the cells that could not be read.
WITH typed AS (
    SELECT *,
           try_cast(regexp_extract(quantity, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS INTEGER) AS units,
           try_cast(regexp_extract(customer_id, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS customer,
           try_cast(regexp_extract(price, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(12, 4)) AS amount,
           try_strptime(regexp_extract(invoicedate, '^ *(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) *$', 1),
                        '%Y-%m-%d %H:%M:%S') AS moment
    FROM extract_rows
)
SELECT row_id, nullif(invoice, '') AS invoice_no, nullif(stockcode, '') AS stock_code,
       nullif(description, '') AS description, units AS quantity, moment AS invoice_ts, amount AS unit_price,
       customer AS customer_id, nullif(country, '') AS country, nullif(sheet_name, '') AS source_sheet,
       nullif(concat_ws(',',
           if(units IS NULL AND trim(typed.quantity, ' ') <> '', 'quantity', NULL),
           if(moment IS NULL AND trim(invoicedate, ' ') <> '', 'invoice_ts', NULL),
           if(amount IS NULL AND trim(price, ' ') <> '', 'unit_price', NULL),
           if(customer IS NULL AND trim(typed.customer_id, ' ') <> '', 'customer_id', NULL)), '') AS bad_fields
FROM typed
