-- uses: upload_cells as scanned_cells, shaped_cells
SELECT dataset AS upload_id, row_no, column_no, unnest(shapes) AS category FROM shaped_cells
