-- uses: sound_lines
SELECT patient_id, f[2] AS first_name, f[3] AS last_name, f[4] AS ssn, f[5]::DATE AS dob, f[6] AS gender,
       f[7] AS address, f[8] AS city, f[9] AS state, f[10] AS zip, f[11] AS phone
FROM sound_lines WHERE target_table = 'patients' AND patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY line_id) = 1
