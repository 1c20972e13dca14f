SELECT sha256(patient_id::VARCHAR) AS patient_token, first_name[:1] || '***' AS first_name, 'REDACTED' AS last_name,
       'XXX-XX-' || coalesce(ssn[-4:], '') AS masked_ssn, year(dob)::INT AS birth_year, gender, 'REDACTED' AS address,
       city[:1] || '***' AS city, state, zip[:3] AS zip_region, '###-###-' || coalesce(phone[-4:], '') AS masked_phone
FROM patients
