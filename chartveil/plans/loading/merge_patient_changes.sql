-- uses: deciding_changes
FROM patients WHERE patient_id NOT IN (SELECT patient_id FROM patient_changes)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at) FROM deciding_changes WHERE change_type <> 'delete'
