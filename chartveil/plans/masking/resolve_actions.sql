-- uses: upload_findings, column_actions
SELECT dataset AS upload_id, column_no, mask_action FROM column_actions
