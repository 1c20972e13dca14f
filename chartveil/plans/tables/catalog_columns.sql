-- uses: raw_columns
FROM raw_columns
UNION ALL SELECT 'customer', 'full', (row_number() OVER ())::INT, column_name FROM (DESCRIBE customer)
UNION ALL SELECT 'orders', 'full', (row_number() OVER ())::INT, column_name FROM (DESCRIBE orders)
UNION ALL SELECT 'pages', 'full', (row_number() OVER ())::INT, column_name FROM (DESCRIBE pages)
