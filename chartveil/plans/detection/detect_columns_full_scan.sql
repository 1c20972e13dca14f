-- uses: upload_findings
WITH rescanned AS (
    SELECT *, by_name || list_filter(by_all, lambda category: category NOT IN by_name) AS new_types,
           concat_ws(', ', if(by_name <> [], 'keyword', NULL), if(by_all <> [], 'regex', NULL)) AS new_methods,
           CASE new_methods WHEN 'keyword, regex' THEN 'High' WHEN '' THEN 'Low' ELSE 'Medium' END AS new_confidence,
           new_types <> types OR new_confidence <> confidence AS sample_differs
    FROM upload_findings
)
SELECT upload_id, column_no, value_count, coalesce(array_to_string(new_types, ', '), '') AS phi_types,
       new_methods AS methods, new_confidence AS confidence, new_types <> [] AS flagged, sample_differs
FROM rescanned
