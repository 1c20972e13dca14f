-- uses: upload_cells, white_space
SELECT dataset AS upload_id, row_no, column_no, column_name,
       value AS cell_value, trim(value, (FROM white_space)) AS stripped_value
FROM upload_cells
