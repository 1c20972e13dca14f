SELECT insurance_id, 'REDACTED' AS masked FROM insurance
