-- uses: column_actions, white_space
SELECT dataset, row_no, column_no, column_name, value, stripped, mask_action,
       CASE WHEN value IS NOT NULL THEN CASE mask_action
            WHEN 'mask_ssn' THEN 'XXX-XX-' || if(length(digits) >= 4, right(digits, 4), 'XXXX')
            WHEN 'mask_phone' THEN '###-###-' || if(length(digits) >= 4, right(digits, 4), '####')
            WHEN 'year' THEN coalesce(nullif(regexp_extract(value, '(19|20)[0-9]{2}'), ''),
                if(gentle, 'XXXX', 'REDACTED'))
            WHEN 'initial' THEN upper(replace(left(stripped, 1), 'ß', 'ss')) || '***'
            WHEN 'redact' THEN 'REDACTED'
            WHEN 'zip_prefix' THEN left(stripped, 3)
            WHEN 'keep_city' THEN stripped
            WHEN 'token_full' THEN sha256(stripped)
            WHEN 'token_short' THEN left(sha256(stripped), 8)
            ELSE value END END AS masked
FROM (SELECT *, trim(value, (FROM white_space)) AS stripped, regexp_replace(value, '[^0-9]', '', 'g') AS digits
      FROM scanned_cells)
JOIN (SELECT dataset, column_no, mask_action, gentle FROM column_actions) USING (dataset, column_no)
