-- uses: upload_findings, read_upload_cells
SELECT upload_id, column_no, flagged, value_count, count(DISTINCT stripped_value) AS distinct_count
FROM upload_findings LEFT JOIN read_upload_cells USING (upload_id, column_no) GROUP BY ALL
