-- uses: white_space
SELECT patient_id, upper(replace(left(trim(first_name, (FROM white_space)), 1), 'ß', 'ss')) || '***' AS masked
FROM patients
