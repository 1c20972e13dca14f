SELECT form_no, if(found = '', 'REDACTED', found) AS masked
FROM (SELECT form_no, regexp_extract(dob, '(19|20)[0-9]{2}') AS found FROM intake_forms)
