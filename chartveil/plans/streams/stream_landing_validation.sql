-- uses: check_column_types
SELECT file_name, target_table, count(*) AS line_count, count(*) FILTER (well_formed AND NOT failed) AS valid_count,
       count(*) FILTER (failed) AS invalid_count, count(*) FILTER (NOT well_formed) AS malformed_count
FROM (SELECT *, line_id IN (SELECT line_id FROM check_column_types) AS failed FROM data_lines) GROUP BY ALL
