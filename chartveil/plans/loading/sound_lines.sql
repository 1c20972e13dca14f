-- uses: check_column_types
SELECT line_id, target_table, list(field_value ORDER BY field_no) AS f, try_cast(f[1] AS BIGINT) AS patient_id
FROM read_csv JOIN data_lines USING (line_id)
WHERE well_formed AND line_id NOT IN (SELECT line_id FROM check_column_types)
GROUP BY line_id, target_table
