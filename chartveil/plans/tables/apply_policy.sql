SELECT sha256(form_no::VARCHAR) AS form_token, sha256(patient_id) AS patient_token,
       left(full_name, 1) || '***' AS name_initial, concat('XXX-XX-', right(ssn, 4)) AS masked_ssn,
       left(zip, 3) AS zip_region, strftime(submitted_at, '%Y-%m') AS submitted_period,
       'REDACTED' AS email, nursing_unit, weight_kg
FROM intake_forms
