SELECT DISTINCT line_id, file_name, target_table, csv_text,
       coalesce(CASE target_table
           WHEN 'patients' THEN regexp_full_match(csv_text, '(("([^"]|"")*"|[^",\r\n]*),){10}("([^"]|"")*"|[^",\r\n]*)')
           ELSE regexp_full_match(csv_text, '(("([^"]|"")*"|[^",\r\n]*),){4}("([^"]|"")*"|[^",\r\n]*)') END,
           false) AS well_formed
FROM landing_lines WHERE line_no <> 1
