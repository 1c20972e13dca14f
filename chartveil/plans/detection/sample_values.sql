-- uses: upload_cells as scanned_cells, shaped_cells
SELECT dataset AS upload_id, column_no, sample_no::INT AS sample_no, row_no, value AS cell_value
FROM shaped_cells WHERE sample_no <= 50
