SELECT unnest(range(1, 8)) AS rule_no,
       unnest(['SSN', 'Phone/Fax', 'Email', 'Date', 'ZIP', 'IP Address', 'URL']) AS category
