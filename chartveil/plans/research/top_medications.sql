-- uses: view_medical_records
WITH usage AS (
    SELECT diagnosis, medication, count(DISTINCT patient_token) AS patient_count, count(*) AS record_count
    FROM view_medical_records WHERE patient_token IS NOT NULL AND diagnosis IS NOT NULL AND medication IS NOT NULL
    GROUP BY ALL
)
SELECT diagnosis, (row_number() OVER most_used)::INT AS medication_rank, medication, patient_count, record_count
FROM usage WINDOW most_used AS (PARTITION BY diagnosis ORDER BY patient_count DESC, record_count DESC, medication)
QUALIFY medication_rank <= 3
