-- uses: form_columns
SELECT * REPLACE ('generalize' AS mask_mode) FROM form_columns
