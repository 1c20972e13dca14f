-- uses: data_lines
SELECT line_id, row_number() OVER (ORDER BY line_id) AS serial FROM data_lines
