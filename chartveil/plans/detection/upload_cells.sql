-- uses: upload_columns, missing_markers
SELECT dataset, row_no, column_no, column_name,
       CASE WHEN cells[column_no] NOT IN (FROM missing_markers) THEN cells[column_no] END AS value
FROM upload_rows JOIN upload_columns ON dataset = upload_id
