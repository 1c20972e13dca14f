SELECT record_id, left(pcp_name, 5) || '***' AS masked FROM medical_records
