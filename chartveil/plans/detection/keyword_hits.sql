-- uses: upload_columns, keyword_rules
SELECT DISTINCT dataset AS upload_id, column_no, category, rule_no
FROM upload_columns JOIN keyword_rules ON contains(lower(column_name), keyword)
