-- uses: white_space
SELECT patient_id, left(trim(zip, (FROM white_space)), 3) AS masked FROM patients
