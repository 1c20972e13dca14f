-- uses: patient_columns as scanned_columns, patient_cells as scanned_cells, masked_cells
SELECT * EXCLUDE row_no FROM (SELECT row_no, column_name, masked FROM masked_cells)
PIVOT (first(masked) FOR column_name IN (
    'patient_id', 'first_name', 'last_name', 'ssn', 'dob', 'gender', 'address', 'city', 'state', 'zip', 'phone')
    GROUP BY row_no)
