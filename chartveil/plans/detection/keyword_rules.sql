-- The default keywords. Those that contain a shorter keyword of their category can add no hit and are left out.
SELECT rule_no, category, unnest(string_split(words, ' ')) AS keyword
FROM (VALUES
    (1, 'Name', 'name physician pcp doctor provider'),
    (2, 'Geographic', 'addr street city zip postal county district location'),
    (3, 'Date', 'dob dod date timestamp'),
    (4, 'Phone/Fax', 'phone cell mobile fax contact_number'),
    (5, 'Email', 'email e_mail'),
    (6, 'SSN', 'ssn social_security sin'),
    (7, 'Medical Record #', 'mrn medical_record record_number record_id chart_number'),
    (8, 'Health Plan ID', 'member_id beneficiary plan_id group_number group_id insurance_id'),
    (9, 'Account Number', 'account_number account_id account_no acct'),
    (10, 'Certificate/License', 'license certificate cert_number'),
    (11, 'Vehicle ID', 'vin vehicle_id license_plate plate_number'),
    (12, 'Device ID', 'device_id device_serial serial_number imei'),
    (13, 'URL', 'url website web_address webpage'),
    (14, 'IP Address', 'ip_addr'),
    (15, 'Biometric', 'fingerprint biometric voice_print retina'),
    (16, 'Photo', 'photo image picture face'),
    (17, 'Unique ID', 'patient_id unique_id uid subject_id')
) AS rules(rule_no, category, words)
