-- uses: form_cells as scanned_cells, masked_cells
FROM (SELECT row_no AS form_no, column_name, masked FROM masked_cells)
PIVOT (first(masked) FOR column_name IN (
    'patient_id', 'mrn', 'full_name', 'dob', 'ssn', 'gender', 'ethnicity', 'street_address', 'city', 'county',
    'state', 'zip', 'mobile', 'email', 'alt_contact', 'member_id', 'acct_no', 'license_number', 'vehicle_id',
    'device_id', 'portal_url', 'ip_address', 'fingerprint_ref', 'photo_file', 'nursing_unit', 'weight_kg',
    'date_of_death', 'legacy_ref', 'notes', 'spare_field') GROUP BY form_no)
