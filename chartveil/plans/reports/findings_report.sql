-- uses: upload_findings
SELECT upload_id, column_no, column_name, phi_types, methods, confidence, points FROM upload_findings WHERE flagged
