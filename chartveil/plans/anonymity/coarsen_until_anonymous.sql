-- uses: view_patients
WITH RECURSIVE steps(step, width, length) AS (
    VALUES (1, 1, 3), (2, 5, 3), (3, 10, 2), (4, 20, 1), (5, 20, 0)
), attempts AS (
    SELECT patient_token, birth_year, gender, zip_region, 0 AS release_round,
           NULL::INT AS birth_from, NULL::INT AS band_years, NULL::VARCHAR AS zip_part, false AS released
    FROM view_patients
    UNION ALL
    SELECT *, count(*) OVER (PARTITION BY band_start, gender, prefix) >= 5
    FROM (SELECT patient_token, birth_year, gender, zip_region, step,
        (floor(birth_year / width) * width)::INT AS band_start,
                 width, if(length = 0, '', left(zip_region, length)) AS prefix
          FROM attempts JOIN steps ON step = release_round + 1 WHERE NOT released)
)
SELECT patient_token, release_round, birth_from, band_years, outcome.gender, zip_part
FROM view_patients LEFT JOIN (FROM attempts WHERE released) AS outcome USING (patient_token)
