-- uses: view_patients, white_space, missing_markers
WITH clues AS (
    SELECT form_no, try_cast(regexp_extract(dob, '(19|20)[0-9]{2}') AS INT) AS birth_year,
           if(gender IN (FROM missing_markers), NULL, trim(gender, (FROM white_space))) AS gender,
           if(zip IN (FROM missing_markers), NULL, left(trim(zip, (FROM white_space)), 3)) AS zip_region,
           regexp_replace(mobile, '[^0-9]', '', 'g') AS digits
    FROM intake_forms
)
SELECT form_no, count(patient_token) AS candidates,
       count(*) FILTER (length(digits) >= 4 AND masked_phone = '###-###-' || right(digits, 4)) AS candidates_with_tail,
       1 IN (candidates, candidates_with_tail) AS singled_out
FROM clues LEFT JOIN view_patients USING (birth_year, gender, zip_region) GROUP BY form_no
