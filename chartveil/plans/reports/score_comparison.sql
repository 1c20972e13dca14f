-- uses: upload_scores, grades
WITH residual AS (
    SELECT upload_id, score AS score_before,
           CASE coalesce(mask_mode, 'full') WHEN 'full' THEN 0 WHEN 'generalize' THEN generalized_points
                WHEN 'audit' THEN NULL ELSE 100 END AS deductions_after,
           if(deductions_after > 100, 0, 100 - deductions_after) AS score_after
    FROM upload_scores
)
SELECT upload_id, score_before, earlier.grade AS grade_before, deductions_after, score_after,
       later.grade AS grade_after, score_after - score_before AS improvement
FROM residual JOIN grades AS earlier ON score_before BETWEEN earlier.lowest AND earlier.highest
LEFT JOIN grades AS later ON score_after BETWEEN later.lowest AND later.highest
