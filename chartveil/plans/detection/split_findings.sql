-- uses: upload_findings
SELECT upload_id, if(flagged, 'flagged', 'clean') AS list_name,
       (row_number() OVER (PARTITION BY upload_id, flagged ORDER BY column_no))::INT AS place, column_no, column_name
FROM upload_findings
