-- uses: upload_columns as scanned_columns, upload_cells as scanned_cells, findings
SELECT dataset AS upload_id, * FROM findings
