SELECT patient_id, if(last_name IS NULL, NULL, 'REDACTED') AS masked FROM patients
