-- uses: load_patients
SELECT row_number() OVER (ORDER BY line_id) AS insurance_id, patient_id,
       f[2] AS insurance_provider, f[3] AS member_id, f[4] AS group_number, f[5]::DATE AS policy_effective_date
FROM sound_lines
WHERE target_table = 'insurance' AND (patient_id IS NULL OR patient_id IN (SELECT patient_id FROM load_patients))
