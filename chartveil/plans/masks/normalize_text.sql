-- uses: white_space
SELECT patient_id, trim(address, (FROM white_space)) AS masked FROM patients
