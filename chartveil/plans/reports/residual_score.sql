-- uses: upload_scores, grades
WITH options AS (
    SELECT upload_id, unnest(['audit', 'generalize', 'full']) AS mask_mode,
           unnest([NULL, generalized_points, 0]) AS deductions_after
    FROM upload_scores
), residual AS (
    SELECT *, if(deductions_after > 100, 0, 100 - deductions_after) AS score_after FROM options
)
SELECT residual.*, grade AS grade_after FROM residual LEFT JOIN grades ON score_after BETWEEN lowest AND highest
