FROM (SELECT 'medical_records' AS child_table, record_id AS child_id, patient_id FROM medical_records
      UNION ALL SELECT 'insurance', insurance_id, patient_id FROM insurance)
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients)
