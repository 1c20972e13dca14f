SELECT patient_id, year(dob)::INT AS masked FROM patients
