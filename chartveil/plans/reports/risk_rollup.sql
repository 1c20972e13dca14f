-- uses: upload_scores
SELECT CASE grouping(department, upload_month) WHEN 0 THEN 'month' WHEN 1
       THEN 'department' ELSE 'all' END AS total_level,
       department, upload_month, count(*) AS upload_count, coalesce(sum(row_count), 0)::BIGINT AS row_count,
       avg(score) AS mean_score, min(score) AS worst_score, count(*) FILTER (score < 60) AS unshareable_count
FROM (SELECT *, strftime(uploaded_at, '%Y-%m') AS upload_month FROM upload_scores)
GROUP BY ROLLUP (department, upload_month)
