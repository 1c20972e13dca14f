-- uses: upload_columns as scanned_columns, upload_cells as scanned_cells, findings as rule_findings, verdicts
SELECT * REPLACE (CASE WHEN verdict IS NULL THEN types WHEN verdict = 'none' THEN [] ELSE [verdict] END AS types,
                  if(verdict IS NULL, confidence, 'High') AS confidence,
                  coalesce(verdict <> 'none', flagged) AS flagged)
FROM rule_findings LEFT JOIN verdicts USING (dataset, column_no)
