-- uses: column_hits
SELECT *, by_name || list_filter(by_sample, lambda category: category NOT IN by_name) AS types,
       coalesce(array_to_string(types, ', '), '') AS phi_types,
       concat_ws(', ', if(by_name <> [], 'keyword', NULL), if(by_sample <> [], 'regex', NULL)) AS methods,
       CASE methods WHEN 'keyword, regex' THEN 'High' WHEN '' THEN 'Low' ELSE 'Medium' END AS confidence,
       CASE confidence WHEN 'High' THEN 10 WHEN 'Medium' THEN 5 ELSE 0 END AS points,
       types <> [] AS flagged
FROM column_hits
