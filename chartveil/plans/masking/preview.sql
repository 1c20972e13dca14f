-- uses: upload_findings, masked_cells
SELECT dataset AS upload_id, row_no, column_no, column_name, value AS value_before, masked AS value_after
FROM masked_cells QUALIFY dense_rank() OVER (PARTITION BY dataset ORDER BY row_no) <= 5
