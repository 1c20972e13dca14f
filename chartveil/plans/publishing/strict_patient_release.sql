-- uses: white_space
SELECT sha256(patient_id::VARCHAR) AS patient_token, if(year(dob) > 1935, year(dob)::INT, NULL) AS birth_year,
       year(dob) <= 1935 AS aged_90_plus, gender, state,
       if(prefix IN (SELECT zip_prefix FROM zip_areas WHERE population > 20000), prefix, '000') AS zip_region
FROM (SELECT *, left(trim(zip, (FROM white_space)), 3) AS prefix FROM patients)
