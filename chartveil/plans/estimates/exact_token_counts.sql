-- uses: white_space
SELECT id_column, sha256(value) AS token, count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY id_column))::BIGINT AS total
FROM (SELECT 'medical_records.patient_id' AS id_column, patient_id::VARCHAR AS value FROM medical_records
      UNION ALL SELECT 'insurance.member_id', trim(member_id, (FROM white_space)) FROM insurance
      UNION ALL SELECT 'insurance.group_number', trim(group_number, (FROM white_space)) FROM insurance)
WHERE value IS NOT NULL GROUP BY id_column, value
