SELECT sha256(insurance_id::VARCHAR) AS insurance_token,
       if(patient_id IN (SELECT patient_id FROM patients), sha256(patient_id::VARCHAR), NULL) AS patient_token,
       insurance_provider, 'MEMXXXXXX' AS member_id_masked, 'GRPXXXX' AS group_number_masked,
       year(policy_effective_date)::INT AS policy_effective_year
FROM insurance
