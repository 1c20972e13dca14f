-- uses: form_columns as scanned_columns, form_cells as scanned_cells, masked_cells, findings, grades
WITH counted AS (
    SELECT count_if(confidence = 'High')::INT AS high_count, count_if(confidence = 'Medium')::INT AS medium_count,
           10 * high_count AS high_points, 5 * medium_count AS medium_points, sum(points)::INT AS deductions,
           greatest(0, 100 - deductions) AS score
    FROM findings)
SELECT row_no AS form_no, column_no, column_name, value AS value_before, masked AS value_full,
       (SELECT count(*) FROM intake_forms) AS row_count, counted.*, grade, severity
FROM masked_cells, counted JOIN grades ON score BETWEEN lowest AND highest
WHERE row_no IN (SELECT form_no FROM intake_forms ORDER BY form_no LIMIT 5)
