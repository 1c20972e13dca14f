-- uses: compliance_score
SELECT severity, count(*) AS upload_count,
       sum(high_points)::BIGINT AS high_points, sum(medium_points)::BIGINT AS medium_points
FROM compliance_score GROUP BY severity
