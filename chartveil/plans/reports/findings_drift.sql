-- uses: upload_findings
WITH deliveries AS (
    SELECT upload_id, lag(upload_id) OVER (PARTITION BY file_name ORDER BY uploaded_at, upload_id) AS previous_upload_id
    FROM uploads QUALIFY previous_upload_id IS NOT NULL
), named AS (
    SELECT dataset, column_name, phi_types, confidence, flagged FROM upload_findings WHERE column_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, column_name ORDER BY column_no) = 1
)
SELECT upload_id, column_name, previous_upload_id,
       CASE WHEN was.dataset IS NULL THEN if(now.flagged, 'added', NULL)
            WHEN now.dataset IS NULL THEN if(was.flagged, 'removed', NULL)
            WHEN was.phi_types <> now.phi_types OR was.confidence <> now.confidence THEN 'changed' END AS drift,
       was.phi_types AS types_before, now.phi_types AS types_after,
       was.confidence AS confidence_before, now.confidence AS confidence_after
FROM (FROM deliveries JOIN named ON dataset = previous_upload_id) AS was
FULL JOIN (FROM deliveries JOIN named ON dataset = upload_id) AS now USING (upload_id, previous_upload_id, column_name)
WHERE drift IS NOT NULL
