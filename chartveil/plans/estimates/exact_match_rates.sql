-- uses: form_cells as scanned_cells, shaped_cells, pattern_rules
SELECT column_name, category, avg((category IN shapes)::INT) AS rate, count(value) AS value_count
FROM (FROM form_columns, pattern_rules) LEFT JOIN shaped_cells USING (column_name) GROUP BY ALL
