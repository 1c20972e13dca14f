SELECT record_id, strftime(admissions_date, '%Y-%m') AS masked FROM medical_records
