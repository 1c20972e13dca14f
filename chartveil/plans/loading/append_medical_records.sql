-- uses: load_patients
FROM medical_records
UNION ALL
SELECT (SELECT coalesce(max(record_id), 0) FROM medical_records) + row_number() OVER (ORDER BY line_id),
       patient_id, f[2]::DATE, f[3], f[4], f[5]
FROM sound_lines
WHERE target_table = 'medical_records'
  AND (patient_id IS NULL OR patient_id IN (SELECT patient_id FROM load_patients UNION SELECT patient_id FROM patients))
