-- uses: upload_findings
WITH tallies AS (
    SELECT upload_id, (count(*) FILTER (confidence = 'High'))::INT AS high_count,
           (count(*) FILTER (confidence = 'Medium'))::INT AS medium_count,
           coalesce(sum(value_count) FILTER (flagged), 0)::BIGINT AS flagged_cells,
           coalesce(sum(4 * ('Name' IN types)::INT + 3 * ('SSN' IN types)::INT + 2 * ('Date' IN types)::INT
                        + 2 * ('ZIP' IN types)::INT
                        + if('Geographic' IN types AND regexp_matches(lower(column_name), 'city|town|municipality'), 3,
                            0)),
                    0)::INT AS generalized_points
    FROM uploads LEFT JOIN upload_findings USING (upload_id) GROUP BY upload_id
)
SELECT *, (SELECT count(*) FROM upload_rows WHERE upload_rows.upload_id = uploads.upload_id) AS row_count,
       10 * high_count + 5 * medium_count AS deductions, greatest(0, 100 - deductions) AS score
FROM uploads JOIN tallies USING (upload_id)
