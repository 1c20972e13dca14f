-- uses: upload_findings, column_actions
SELECT dataset AS upload_id, column_no, column_actions.column_name, if(flagged, 'passthrough', 'stray') AS exposure,
       count(*) AS exposed_cells, min(row_no) AS first_row_no
FROM shaped_cells JOIN column_actions USING (dataset, column_no)
WHERE mask_mode IS DISTINCT FROM 'audit' AND (mask_action = 'passthrough' OR (NOT flagged AND shapes <> []))
GROUP BY ALL
