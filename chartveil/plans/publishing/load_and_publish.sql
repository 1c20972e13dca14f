-- uses: load_medical_records, load_insurance
SELECT sha256(record_id::VARCHAR) AS record_token, sha256(admission.patient_id::VARCHAR) AS patient_token,
       strftime(admissions_date, '%Y-%m') AS admissions_period, pcp_name[:5] || '***' AS pcp_masked,
       year(dob)::INT AS birth_year,
       if(admission.patient_id IS NULL, NULL, 'XXX-XX-' || coalesce(ssn[-4:], '')) AS masked_ssn,
       (SELECT count(*) FROM load_insurance AS policy WHERE policy.patient_id = admission.patient_id) AS policy_count
FROM load_medical_records AS admission LEFT JOIN load_patients USING (patient_id)
