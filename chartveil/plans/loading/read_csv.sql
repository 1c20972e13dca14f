-- uses: data_lines
WITH written AS (
    SELECT line_id, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS field
    FROM (SELECT line_id, regexp_extract_all(csv_text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1) AS fields
          FROM data_lines WHERE well_formed)
)
SELECT line_id, field_no, if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, '')) AS field_value,
       'ok' AS status
FROM written
UNION ALL SELECT line_id, 0, NULL, 'malformed' FROM data_lines WHERE NOT well_formed
