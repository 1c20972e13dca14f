SELECT 'forms' AS dataset, 'full' AS mask_mode, (row_number() OVER ())::INT AS column_no, column_name
FROM (DESCRIBE SELECT * EXCLUDE (form_no, submitted_at) FROM intake_forms)
