-- uses: patient_columns_by_mode as scanned_columns, patient_cells_by_mode as scanned_cells, masked_cells, view_patients
WITH profiles AS (
    SELECT dataset AS policy_name,
           list(masked ORDER BY column_no) FILTER (column_name NOT IN ('patient_id', 'ssn', 'phone')) AS body,
           list(masked ORDER BY column_no) FILTER (column_name IN ('ssn', 'phone')) AS tails
    FROM masked_cells GROUP BY dataset, row_no
    UNION ALL
    SELECT 'view', [first_name, last_name, birth_year::VARCHAR, gender, address, city, state, zip_region],
           [masked_ssn, masked_phone]
    FROM view_patients
), classes AS (
    SELECT policy_name, 'all' AS known_columns, count(*) AS size FROM profiles GROUP BY policy_name, body, tails
    UNION ALL SELECT policy_name, 'no_tails', count(*) FROM profiles GROUP BY policy_name, body
)
SELECT policy_name, known_columns, count(size) AS class_count, count(*) FILTER (size = 1) AS unique_patients,
       coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS patients_below_five, count(size) / sum(size) AS mean_risk
FROM (FROM unnest(['full', 'generalize', 'view']) AS policies(policy_name),
    unnest(['all', 'no_tails']) AS known(known_columns))
LEFT JOIN classes USING (policy_name, known_columns) GROUP BY ALL
