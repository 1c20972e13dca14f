-- uses: upload_findings, masked_cells
SELECT sha256(stripped) AS token, left(sha256(stripped), 8) AS short_token, stripped AS raw_identifier,
       count(DISTINCT upload_id) AS upload_count, first(upload_id ORDER BY uploaded_at, upload_id) AS first_upload_id
FROM masked_cells JOIN uploads ON upload_id = dataset
WHERE mask_action IN ('token_full', 'token_short') AND value IS NOT NULL
GROUP BY stripped
