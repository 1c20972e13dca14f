-- uses: upload_cells as scanned_cells, shaped_cells, pattern_rules
SELECT dataset AS upload_id, column_no, category, count(value)::INT AS sample_size,
       (count(*) FILTER (category IN shapes))::INT AS match_count,
       match_count / nullif(sample_size, 0) AS match_rate, coalesce(match_rate >= 0.5, false) AS hit
FROM (FROM upload_columns, pattern_rules)
LEFT JOIN (FROM shaped_cells WHERE sample_no <= 50) USING (dataset, column_no)
GROUP BY dataset, column_no, category
