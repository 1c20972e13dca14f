-- uses: upload_findings, masked_cells
SELECT upload_id, if(mask_mode IN ('audit', 'generalize'), mask_mode, 'full') AS mode_used,
       (SELECT count(*) FROM upload_rows WHERE upload_rows.upload_id = uploads.upload_id) AS rows_written,
       (SELECT count(*) FROM masked_cells WHERE dataset = upload_id AND masked <> value) AS cells_changed
FROM uploads
