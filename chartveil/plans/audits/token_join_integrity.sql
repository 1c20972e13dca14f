-- uses: view_patients, link_parent_token
WITH raw AS (
    SELECT 'medical_records' AS name, patient_id FROM medical_records
    UNION ALL SELECT 'insurance', patient_id FROM insurance
), masked AS (
    SELECT relation_name AS name, row_token, patient_token FROM link_parent_token
), counts AS (
    SELECT relation_name,
           (SELECT count(*) FROM raw WHERE name = relation_name) AS raw_rows,
           (SELECT count(*) FROM raw WHERE name = relation_name AND patient_id IS NULL) AS raw_null_keys,
           (SELECT count(patient_id)
               FROM raw ANTI JOIN patients USING (patient_id) WHERE name = relation_name) AS raw_orphans,
           (SELECT count(*) FROM masked WHERE name = relation_name) AS masked_rows,
           (SELECT count(DISTINCT row_token) FROM masked WHERE name = relation_name) AS distinct_row_tokens,
           (SELECT count(*) FROM masked JOIN view_patients USING (patient_token)
               WHERE name = relation_name) AS joined_rows,
           (SELECT count(*) FROM view_patients)
           - (SELECT count(DISTINCT patient_token) FROM masked WHERE name = relation_name) AS patients_without_rows
    FROM unnest(['medical_records', 'insurance']) AS relations(relation_name)
)
SELECT *, raw_rows = masked_rows AND raw_rows = distinct_row_tokens
          AND raw_rows = joined_rows + raw_null_keys + raw_orphans AS intact
FROM counts
