-- uses: view_patients, view_medical_records, view_insurance
WITH admissions AS (
    SELECT patient_token, birth_year, gender, zip_region, count(record_token) AS record_count,
           count(DISTINCT diagnosis) AS diagnosis_count, min(admissions_period) AS first_period,
           max(admissions_period) AS last_period
    FROM view_patients LEFT JOIN view_medical_records USING (patient_token) GROUP BY ALL
), cover AS (
    SELECT patient_token, count(insurance_token) AS policy_count,
           first(insurance_provider ORDER BY policy_effective_year DESC NULLS LAST, insurance_token) AS latest_provider
    FROM view_patients LEFT JOIN view_insurance USING (patient_token) GROUP BY ALL
)
FROM admissions JOIN cover USING (patient_token)
