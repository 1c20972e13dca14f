-- uses: read_csv
WITH declared AS (
    SELECT target_table, generate_subscripts(names, 1) AS field_no, unnest(names) AS column_name,
           unnest(limits) AS max_length
    FROM (VALUES
        ('patients', ['patient_id', 'first_name', 'last_name', 'ssn', 'dob', 'gender', 'address', 'city', 'state',
            'zip', 'phone'],
         [NULL, 50, 50, 11, NULL, 50, 100, 25, 2, 10, 25]),
        ('medical_records', ['patient_id', 'admissions_date', 'diagnosis', 'medication', 'pcp_name'],
         [NULL, NULL, NULL, 100, 100]),
        ('insurance', ['patient_id', 'insurance_provider', 'member_id', 'group_number', 'policy_effective_date'],
         [NULL, 100, 20, 20, NULL])
    ) AS tables(target_table, names, limits)
)
SELECT line_id, column_name, target_table,
       CASE WHEN length(field_value) > max_length THEN 'too_long'
            WHEN column_name = 'patient_id'
                 AND NOT (regexp_full_match(field_value, ' *[+-]?[0-9]+ *')
                     AND try_cast(field_value AS BIGINT) IS NOT NULL) THEN 'bad_integer'
            WHEN column_name IN ('dob', 'admissions_date', 'policy_effective_date')
                 AND (regexp_full_match(field_value, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                      AND try_cast(field_value AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_date' END AS problem
FROM read_csv JOIN data_lines USING (line_id) JOIN declared USING (target_table, field_no)
WHERE field_value IS NOT NULL AND problem IS NOT NULL
