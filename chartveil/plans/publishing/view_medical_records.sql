SELECT sha256(record_id::VARCHAR) AS record_token,
       if(patient_id IN (SELECT patient_id FROM patients), sha256(patient_id::VARCHAR), NULL) AS patient_token,
       strftime(admissions_date, '%Y-%m') AS admissions_period, diagnosis, medication,
       pcp_name[:5] || '***' AS pcp_masked
FROM medical_records
