-- uses: form_columns as scanned_columns, form_cells as scanned_cells, findings, grades
WITH scored AS (SELECT *, greatest(0, 100 - sum(points) OVER ())::INT AS score FROM findings)
SELECT column_name, phi_types, methods, confidence, flagged,
       coalesce(list_filter(['SSN', 'Name', 'Date', 'Phone/Fax', 'ZIP', 'Geographic'], lambda topic: topic IN types)[1],
                if(flagged, 'other', NULL)) AS advice_for,
       (SELECT count(*) FROM intake_forms) AS row_count, score, grade
FROM scored JOIN grades ON score BETWEEN lowest AND highest
