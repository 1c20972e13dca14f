-- uses: check_column_types
SELECT try_cast(field_value AS BIGINT) AS patient_id, if(patient_id IS NULL, 'missing', 'repeated') AS problem,
       count(*) AS line_count, min(line_id) AS first_line_id
FROM read_csv JOIN data_lines USING (line_id)
WHERE target_table = 'patients' AND field_no = 1
  AND line_id NOT IN (SELECT line_id FROM check_column_types WHERE problem = 'bad_integer')
GROUP BY 1 HAVING patient_id IS NULL OR count(*) > 1
