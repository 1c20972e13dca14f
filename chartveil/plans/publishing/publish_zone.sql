-- uses: view_patients, view_medical_records, view_insurance
WITH listed AS (
    SELECT 'patients' AS relation_name, (row_number() OVER ())::INT AS column_no, column_name
    FROM (DESCRIBE FROM view_patients)
    UNION ALL SELECT 'medical_records', (row_number() OVER ())::INT, column_name
    FROM (DESCRIBE FROM view_medical_records)
    UNION ALL SELECT 'insurance', (row_number() OVER ())::INT, column_name FROM (DESCRIBE FROM view_insurance)
), cells AS (
    FROM (SELECT 'patients' AS relation_name, COLUMNS(*)::VARCHAR FROM view_patients
          UNION ALL BY NAME SELECT 'medical_records' AS relation_name, COLUMNS(*)::VARCHAR FROM view_medical_records
          UNION ALL BY NAME SELECT 'insurance' AS relation_name, COLUMNS(*)::VARCHAR FROM view_insurance)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE relation_name)))
)
SELECT relation_name, column_no, column_name, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(value) AS null_count, count(DISTINCT value) AS distinct_count
FROM listed LEFT JOIN cells USING (relation_name, column_name) GROUP BY ALL
