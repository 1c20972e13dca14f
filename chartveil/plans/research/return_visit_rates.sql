-- uses: view_patients, view_medical_records
WITH visits AS (
    SELECT DISTINCT patient_token, admissions_period, (admissions_period || '-01')::DATE AS first_day
    FROM view_medical_records WHERE admissions_period IS NOT NULL
), followed AS (
    SELECT *, EXISTS (FROM visits AS later WHERE later.patient_token = visits.patient_token
                      AND datediff('month', visits.first_day, later.first_day) BETWEEN 1 AND 3) AS returned
    FROM visits
)
SELECT admissions_period, (floor(birth_year / 10) * 10)::INT AS birth_decade, count(*) AS patient_count,
       count(*) FILTER (returned) AS returned_count, avg(returned::INT) AS return_rate
FROM followed JOIN view_patients USING (patient_token) GROUP BY ALL
