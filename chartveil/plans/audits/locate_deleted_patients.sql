-- uses: deciding_changes, read_upload_cells
WITH mentions AS (
    SELECT patient_id::VARCHAR AS text, 'medical_records' AS found_in, NULL::BIGINT AS upload_id, record_id AS row_no
    FROM medical_records
    UNION SELECT patient_id::VARCHAR, 'insurance', NULL, insurance_id FROM insurance
    UNION SELECT trim(patient_id, (FROM white_space)), 'intake_forms', NULL, form_no FROM intake_forms
    UNION SELECT stripped_value, 'upload_rows', upload_id, row_no FROM read_upload_cells
)
SELECT patient_id, found_in, upload_id, count(*) AS row_count
FROM deciding_changes JOIN mentions ON text = patient_id::VARCHAR WHERE change_type = 'delete' GROUP BY ALL
