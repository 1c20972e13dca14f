-- uses: upload_findings
SELECT upload_id, category, count(*)::INT AS column_count, sum(value_count)::BIGINT AS value_count
FROM (SELECT upload_id, unnest(types) AS category, value_count FROM upload_findings) GROUP BY ALL
