SELECT 'patients' AS dataset, 'full' AS mask_mode, (row_number() OVER ())::INT AS column_no, column_name
FROM (DESCRIBE patients)
