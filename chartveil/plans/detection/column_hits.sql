-- uses: keyword_rules, pattern_rules, shaped_cells
-- Per scanned column: the categories that its name, its first 50 values and all its values point to.
WITH by_name AS (
    SELECT dataset, column_no, list(category ORDER BY rule_no) AS by_name
    FROM (SELECT DISTINCT dataset, column_no, rule_no, category
          FROM scanned_columns JOIN keyword_rules ON contains(lower(column_name), keyword))
    GROUP BY ALL
), rates AS (
    SELECT dataset, column_no, rule_no, category, count(*) AS value_count,
           avg((category IN shapes)::INT) FILTER (sample_no <= 50) AS in_sample,
           avg((category IN shapes)::INT) AS in_all
    FROM shaped_cells, pattern_rules GROUP BY ALL
), by_value AS (
    SELECT dataset, column_no, value_count,
           list(category ORDER BY rule_no) FILTER (in_sample >= 0.5) AS by_sample,
           list(category ORDER BY rule_no) FILTER (in_all >= 0.5) AS by_all
    FROM rates GROUP BY ALL
)
SELECT dataset, column_no, column_name, mask_mode, coalesce(value_count, 0) AS value_count,
       coalesce(by_name.by_name, []) AS by_name, coalesce(by_sample, []) AS by_sample, coalesce(by_all, []) AS by_all
FROM scanned_columns LEFT JOIN by_name USING (dataset, column_no) LEFT JOIN by_value USING (dataset, column_no)
