-- uses: form_columns as scanned_columns, form_cells as scanned_cells, findings
WITH daily AS (
    SELECT submitted_at::DATE AS submitted_day, column_name, category,
           count(*) AS value_count, count(*) FILTER (category IN shapes) AS match_count
    FROM shaped_cells, pattern_rules WHERE submitted_at IS NOT NULL GROUP BY ALL
)
SELECT daily.*, NOT flagged AND 2 * match_count >= daily.value_count AS alert
FROM daily JOIN findings USING (column_name) WHERE match_count > 0
