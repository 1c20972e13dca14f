SELECT patient_id, 'XXX-XX-' || if(length(digits) < 4, 'XXXX', right(digits, 4)) AS masked
FROM (SELECT patient_id, regexp_replace(ssn, '[^0-9]', '', 'g') AS digits FROM patients)
