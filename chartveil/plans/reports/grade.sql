-- uses: compliance_score
SELECT grade, count(*) AS upload_count, min(score) AS lowest_score, max(score) AS highest_score
FROM compliance_score GROUP BY grade
