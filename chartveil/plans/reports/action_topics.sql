-- uses: upload_findings
SELECT upload_id, column_no,
       CASE coalesce(mask_mode, 'full')
           WHEN 'full' THEN 'all'
           WHEN 'audit' THEN coalesce(
               list_filter(['SSN', 'Name', 'Date', 'Phone/Fax', 'ZIP', 'Geographic'], lambda topic: topic IN types)[1],
               'general')
           WHEN 'generalize' THEN coalesce(nullif(array_to_string(
               list_filter(['SSN', 'Phone/Fax', 'Date', 'Name', 'ZIP', 'Geographic'], lambda topic: topic IN types)
               || if(list_has_any(types, ['Unique ID', 'Health Plan ID', 'Medical Record #', 'Account Number']), ['ID'],
                   []),
               ', '), ''), 'general')
           ELSE 'undefined' END AS topics
FROM upload_findings WHERE flagged
