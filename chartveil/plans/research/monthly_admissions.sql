-- uses: view_patients, view_medical_records
WITH linked AS (
    SELECT state, admissions_period, patient_token,
           min(admissions_period) OVER (PARTITION BY patient_token) AS first_period
    FROM view_medical_records LEFT JOIN view_patients USING (patient_token) WHERE admissions_period IS NOT NULL
), months AS (
    SELECT state, admissions_period, count(*) AS record_count, count(DISTINCT patient_token) AS patient_count,
           count(DISTINCT patient_token) FILTER (admissions_period = first_period) AS new_patients
    FROM linked GROUP BY ALL
)
SELECT months.*, months.record_count - coalesce(earlier.record_count, 0) AS change_on_month
FROM months LEFT JOIN months AS earlier
  ON earlier.state IS NOT DISTINCT FROM months.state
 AND (earlier.admissions_period || '-01')::DATE + INTERVAL 1 MONTH = (months.admissions_period || '-01')::DATE
