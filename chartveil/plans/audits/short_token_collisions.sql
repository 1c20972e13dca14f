-- uses: white_space
SELECT id_column, left(sha256(value), 8) AS short_token, count(DISTINCT value) AS value_count, count(*) AS row_count
FROM (SELECT 'patients.patient_id' AS id_column, patient_id::VARCHAR AS value FROM patients
      UNION ALL SELECT 'medical_records.record_id', record_id::VARCHAR FROM medical_records
      UNION ALL SELECT 'insurance.member_id', trim(member_id, (FROM white_space)) FROM insurance)
GROUP BY ALL HAVING value_count > 1
