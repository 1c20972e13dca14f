-- uses: view_patients
SELECT ['state,gender,birth_decade', 'state,gender', 'state,birth_decade', 'state', 'gender,birth_decade', 'gender',
        'birth_decade', 'all'][grouping(state, gender, birth_decade) + 1] AS grouped_by,
       state, gender, birth_decade, if(count(*) < 11, NULL, count(*)) AS patient_count, count(*) < 11 AS suppressed
FROM (SELECT state, gender, (floor(birth_year / 10) * 10)::INT AS birth_decade FROM view_patients)
GROUP BY CUBE (state, gender, birth_decade) HAVING count(*) > 0
