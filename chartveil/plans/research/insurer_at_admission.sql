-- uses: view_medical_records, view_insurance
SELECT record_token, admissions_period, insurance_token, insurance_provider, policy_effective_year
FROM view_medical_records AS admission LEFT JOIN view_insurance AS policy
  ON policy.patient_token = admission.patient_token AND policy_effective_year <= left(admissions_period, 4)::INT
QUALIFY row_number() OVER (PARTITION BY record_token ORDER BY policy_effective_year DESC, insurance_token) = 1
