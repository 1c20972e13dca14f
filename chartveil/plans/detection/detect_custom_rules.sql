-- uses: upload_findings
WITH site_keywords AS (
    FROM keyword_rules WHERE keyword NOT IN ('sin', 'face', 'cell', 'provider')
    UNION ALL VALUES (2, 'Geographic', 'town'), (2, 'Geographic', 'municipality'), (3, 'Date', 'born')
), site_names AS (
    SELECT dataset, column_no, list(category ORDER BY rule_no) AS named
    FROM (SELECT DISTINCT dataset, column_no, rule_no, category
          FROM scanned_columns JOIN site_keywords ON contains(lower(column_name), keyword))
    GROUP BY ALL
), site_shapes AS (
    SELECT dataset, column_no,
           if(avg(regexp_full_match(plain, 'MR-[0-9]+')::INT) >= 0.5, ['Medical Record #'], [])
           || if(avg(regexp_full_match(plain, 'MEM[0-9]{6}')::INT) >= 0.5, ['Health Plan ID'], []) AS shaped
    FROM shaped_cells WHERE sample_no <= 50 GROUP BY ALL
), rescanned AS (
    SELECT *, coalesce(named, []) AS name_hits, by_sample || coalesce(shaped, []) AS value_hits,
           name_hits || list_filter(value_hits, lambda category: category NOT IN name_hits) AS new_types,
           concat_ws(', ', if(name_hits <> [], 'keyword', NULL), if(value_hits <> [], 'regex', NULL)) AS new_methods,
           CASE new_methods WHEN 'keyword, regex' THEN 'High' WHEN '' THEN 'Low' ELSE 'Medium' END AS new_confidence,
           new_types <> types OR new_confidence <> confidence AS changed
    FROM upload_findings LEFT JOIN site_names USING (dataset, column_no)
    LEFT JOIN site_shapes USING (dataset, column_no)
)
SELECT upload_id, column_no, coalesce(array_to_string(new_types, ', '), '') AS phi_types,
       new_methods AS methods, new_confidence AS confidence, new_types <> [] AS flagged, changed
FROM rescanned
