-- uses: load_patients
SELECT row_number() OVER (ORDER BY line_id) AS record_id, patient_id,
       f[2]::DATE AS admissions_date, f[3] AS diagnosis, f[4] AS medication, f[5] AS pcp_name
FROM sound_lines
WHERE target_table = 'medical_records' AND (patient_id IS NULL OR patient_id IN (SELECT patient_id FROM load_patients))
