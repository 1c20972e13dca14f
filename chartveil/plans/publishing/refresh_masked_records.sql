-- uses: merge_patient_changes
SELECT relation_name, sha256(id::VARCHAR) AS row_token,
       if(patient_id IN (SELECT patient_id FROM patients), sha256(patient_id::VARCHAR), NULL) AS token_before,
       if(patient_id IN (SELECT patient_id FROM merge_patient_changes), sha256(patient_id::VARCHAR),
           NULL) AS token_after
FROM (SELECT 'medical_records' AS relation_name, record_id AS id, patient_id FROM medical_records
      UNION ALL SELECT 'insurance', insurance_id, patient_id FROM insurance)
WHERE token_before IS DISTINCT FROM token_after
