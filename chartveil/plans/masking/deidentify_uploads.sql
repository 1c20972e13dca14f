-- uses: upload_findings, masked_cells
SELECT dataset AS upload_id, row_no, column_no, masked AS masked_value FROM masked_cells
