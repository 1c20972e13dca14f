-- uses: white_space
WITH details AS (
    SELECT patient_id, leak, trim(detail, (FROM white_space)) AS detail
    FROM patients UNPIVOT (detail FOR leak IN (ssn, phone, last_name, address))
), found AS (
    SELECT record_id, leak FROM medical_records JOIN details USING (patient_id)
    WHERE length(detail) >= 5 AND contains(lower(diagnosis), lower(detail))
    UNION ALL
    SELECT record_id, 'ssn_shape' FROM medical_records WHERE regexp_matches(diagnosis, '(^|\D)\d{3}-\d{2}-\d{4}(\D|$)')
    UNION ALL
    SELECT record_id, 'date_shape' FROM medical_records WHERE regexp_matches(diagnosis, '(^|\D)\d{4}-\d{2}-\d{2}(\D|$)')
)
SELECT sha256(record_id::VARCHAR) AS record_token, leak FROM found
