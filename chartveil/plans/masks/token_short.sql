SELECT record_id, left(sha256(patient_id::VARCHAR), 8) AS masked FROM medical_records
