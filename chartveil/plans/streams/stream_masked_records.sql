-- uses: view_medical_records
FROM view_medical_records
