SELECT patient_id, '###-###-' || if(length(digits) < 4, '####', right(digits, 4)) AS masked
FROM (SELECT patient_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM patients)
