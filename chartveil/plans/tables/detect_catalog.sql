-- uses: catalog_columns as scanned_columns, catalog_cells as scanned_cells, findings
SELECT dataset AS table_name, column_name, column_no, phi_types, methods, confidence, flagged,
       greatest(0, 100 - sum(points) OVER (PARTITION BY dataset))::INT AS table_score
FROM findings
