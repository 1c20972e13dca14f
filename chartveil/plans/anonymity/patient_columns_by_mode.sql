-- uses: patient_columns
SELECT mode AS dataset, mode AS mask_mode, column_no, column_name
FROM patient_columns, unnest(['full', 'generalize']) AS modes(mode)
