-- uses: view_patients, view_medical_records
WITH linked AS (
    SELECT birth_year, gender, zip_region, patient_token, diagnosis,
           count(diagnosis) OVER (PARTITION BY birth_year, gender, zip_region, diagnosis) AS alike
    FROM view_patients LEFT JOIN view_medical_records USING (patient_token)
)
SELECT birth_year, gender, zip_region, count(DISTINCT patient_token) AS patient_count, count(diagnosis) AS record_count,
       count(DISTINCT diagnosis) AS diagnosis_count, max(alike) / nullif(count(diagnosis), 0) AS top_diagnosis_share
FROM linked GROUP BY ALL
