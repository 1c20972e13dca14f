WITH RECURSIVE digits AS (
    SELECT patient_id, dob, regexp_replace(ssn, '[^0-9]', '', 'g') AS ssn,
           right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone
    FROM patients
), links AS (
    SELECT one.patient_id AS a, other.patient_id AS b FROM digits AS one JOIN digits AS other USING (ssn)
    WHERE length(ssn) = 9 AND ssn <> repeat(ssn[1], 9)
    UNION
    SELECT one.patient_id, other.patient_id FROM digits AS one JOIN digits AS other USING (phone, dob)
    WHERE length(phone) = 10 AND phone <> repeat(phone[1], 10)
), reach(patient_id, other) AS (
    SELECT patient_id, patient_id FROM patients
    UNION SELECT b, other FROM reach JOIN links ON a = patient_id
)
SELECT patient_id, min(other) AS person_id, sha256(min(other)::VARCHAR) AS person_token, count(*) AS registration_count
FROM reach GROUP BY patient_id
