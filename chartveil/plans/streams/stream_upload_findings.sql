-- uses: upload_scores, grades
SELECT upload_id, row_count, high_count, medium_count, score, grade
FROM upload_scores JOIN grades ON score BETWEEN lowest AND highest WHERE row_count > 0
