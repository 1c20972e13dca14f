SELECT record_id, sha256(patient_id::VARCHAR) AS masked FROM medical_records
