-- uses: view_medical_records
SELECT medication, left(admissions_period, 4)::INT AS admission_year,
       count(*) AS record_count, count(DISTINCT patient_token) AS patient_count
FROM view_medical_records WHERE patient_token IS NOT NULL AND medication IS NOT NULL AND admissions_period IS NOT NULL
GROUP BY GROUPING SETS ((medication, admission_year), (medication))
