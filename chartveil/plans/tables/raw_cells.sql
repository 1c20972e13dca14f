-- uses: raw_columns, patient_cells
FROM patient_cells
UNION ALL
SELECT dataset, row_no, column_no, column_name, value
FROM (FROM (SELECT 'medical_records' AS dataset, record_id AS row_no, COLUMNS(*)::VARCHAR FROM medical_records
            UNION ALL BY NAME SELECT 'insurance' AS dataset, insurance_id AS row_no, COLUMNS(*)::VARCHAR FROM insurance)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_no)))))
JOIN raw_columns USING (dataset, column_name)
