-- uses: form_columns, missing_markers
SELECT dataset, form_no AS row_no, submitted_at, column_no, column_name,
       CASE WHEN text NOT IN (FROM missing_markers) THEN text END AS value
FROM (FROM intake_forms UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (form_no, submitted_at)))))
JOIN form_columns USING (column_name)
