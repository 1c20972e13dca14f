-- uses: upload_scores, grades
SELECT upload_id, high_count, medium_count, 10 * high_count AS high_points, 5 * medium_count AS medium_points,
       deductions, score, grade, severity,
       CASE grade WHEN 'A' THEN 'Little or nothing in this dataset looks sensitive.'
                  WHEN 'B' THEN 'Have the flagged columns looked over before sharing.'
                  WHEN 'C' THEN 'Masking is advised before this dataset is shared.'
                  WHEN 'D' THEN 'As it stands, this dataset is unsuitable to share.'
                  ELSE 'Do not share this dataset until it has been masked.' END AS verdict
FROM upload_scores JOIN grades ON score BETWEEN lowest AND highest
