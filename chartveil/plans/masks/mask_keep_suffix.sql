SELECT patient_id, concat('###-###-', right(phone, 4)) AS masked FROM patients
