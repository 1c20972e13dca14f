-- uses: raw_columns as scanned_columns, raw_cells as scanned_cells, masked_cells
SELECT masked AS masked_patient_id, count(*) FILTER (dataset = 'patients') AS patient_rows,
       count(*) FILTER (dataset = 'medical_records') AS record_rows,
       count(*) FILTER (dataset = 'insurance') AS policy_rows
FROM masked_cells WHERE column_name = 'patient_id' GROUP BY masked
