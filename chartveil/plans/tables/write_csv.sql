SELECT form_no, nullif(zip, '') AS zip, nullif(full_name, '') AS full_name,
       nullif(street_address, '') AS street_address, nullif(acct_no, '') AS acct_no, nullif(notes, '') AS notes
FROM intake_forms
