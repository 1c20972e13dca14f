-- uses: dataset_summary, score_comparison
WITH lists AS (
    SELECT upload_id,
           string_agg(concat(column_name, ': ', phi_types, ' (', confidence, ')'), '; ' ORDER BY column_no)
               FILTER (flagged) AS flagged_list,
           string_agg(coalesce(column_name, ''), ', ' ORDER BY column_no) FILTER (NOT flagged) AS clean_list
    FROM upload_findings GROUP BY upload_id
)
SELECT dataset_summary.*, score_before, grade_before, score_after, grade_after, improvement,
       coalesce(flagged_list, 'None') AS flagged_columns, coalesce(clean_list, 'None') AS clean_columns
FROM dataset_summary JOIN score_comparison USING (upload_id) LEFT JOIN lists USING (upload_id)
