-- uses: patient_columns
FROM patient_columns
UNION ALL SELECT 'medical_records', 'full', (row_number() OVER ())::INT, column_name FROM (DESCRIBE medical_records)
UNION ALL SELECT 'insurance', 'full', (row_number() OVER ())::INT, column_name FROM (DESCRIBE insurance)
