SELECT recipient, sha256(salt || ':' || record_id) AS record_token,
       if(patient_id IN (SELECT patient_id FROM patients), sha256(salt || ':' || patient_id), NULL) AS patient_token,
       strftime(admissions_date, '%Y-%m') AS admissions_period, diagnosis, medication,
       pcp_name[:5] || '***' AS pcp_masked
FROM medical_records, (VALUES ('registry', 'test-salt-one'), ('university', 'test-salt-two')) AS salts(recipient, salt)
