-- uses: load_patients
WITH keyed AS (
    SELECT line_id,
           CASE WHEN target_table <> 'patients' THEN
                    if(patient_id IS NULL OR patient_id IN (SELECT patient_id FROM load_patients), 'loaded',
                        'patient_id: unknown')
                WHEN patient_id IS NULL THEN 'patient_id: missing'
                WHEN line_id > min(line_id) OVER (PARTITION BY target_table, patient_id) THEN 'patient_id: repeated'
                ELSE 'loaded' END AS verdict
    FROM sound_lines
    UNION ALL
    SELECT line_id, string_agg(column_name || ': ' || problem, '; ' ORDER BY column_name)
    FROM check_column_types GROUP BY line_id
)
SELECT target_table, coalesce(verdict, 'malformed') AS outcome, count(*) AS line_count
FROM data_lines LEFT JOIN keyed USING (line_id)
WHERE target_table IN ('patients', 'medical_records', 'insurance') GROUP BY ALL
