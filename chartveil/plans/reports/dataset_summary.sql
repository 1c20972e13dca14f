-- uses: upload_scores
SELECT upload_id, file_name, row_count, len(column_names)::INT AS column_count,
       high_count + medium_count AS flagged_count
FROM upload_scores
