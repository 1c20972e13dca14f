-- uses: upload_findings, verdicts
WITH judged AS (
    SELECT verdict, if(flagged, types, ['none']) AS detected
    FROM upload_findings JOIN verdicts USING (dataset, column_no)
), categories AS (
    SELECT verdict AS category FROM judged UNION SELECT unnest(detected) FROM judged
)
SELECT category, count(*) FILTER (category = verdict AND category IN detected) AS agreed,
       count(*) FILTER (category <> verdict AND category IN detected) AS false_hits,
       count(*) FILTER (category = verdict AND category NOT IN detected) AS misses,
       agreed / nullif(agreed + false_hits, 0) AS precision_rate, agreed / nullif(agreed + misses, 0) AS recall_rate
FROM categories, judged GROUP BY category
