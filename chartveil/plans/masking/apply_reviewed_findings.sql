-- uses: reviewed_findings as findings, masked_cells
SELECT dataset AS upload_id, row_no, column_no, masked AS masked_value, verdict IS NOT NULL AS reviewed
FROM masked_cells LEFT JOIN verdicts USING (dataset, column_no)
