-- uses: catalog_columns, raw_cells
FROM raw_cells
UNION ALL
SELECT dataset, row_no, column_no, column_name, value
FROM (FROM (SELECT 'customer' AS dataset, c_custkey AS row_no, COLUMNS(*)::VARCHAR FROM customer
            UNION ALL BY NAME SELECT 'orders' AS dataset, o_orderkey AS row_no, COLUMNS(*)::VARCHAR FROM orders
            UNION ALL BY NAME SELECT 'pages' AS dataset, page_id AS row_no, COLUMNS(*)::VARCHAR FROM pages)
      UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_no)))))
JOIN catalog_columns USING (dataset, column_name)
