-- uses: view_medical_records, view_insurance
SELECT 'medical_records' AS relation_name, record_token AS row_token, patient_token FROM view_medical_records
UNION ALL SELECT 'insurance', insurance_token, patient_token FROM view_insurance
