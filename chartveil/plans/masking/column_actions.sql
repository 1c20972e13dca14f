-- uses: findings
SELECT *, mask_mode IS NOT DISTINCT FROM 'generalize' AS gentle,
       CASE WHEN NOT flagged OR mask_mode = 'audit' THEN 'none'
            WHEN 'SSN' IN types THEN 'mask_ssn'
            WHEN 'Phone/Fax' IN types THEN 'mask_phone'
            WHEN 'Date' IN types THEN 'year'
            WHEN 'Name' IN types THEN if(gentle, 'initial', 'redact')
            WHEN 'ZIP' IN types THEN 'zip_prefix'
            WHEN 'Geographic' IN types THEN
                if(gentle AND regexp_matches(lower(column_name), 'city|town|municipality')
                   AND NOT regexp_matches(lower(column_name), 'addr|street'), 'keep_city', 'redact')
            WHEN list_has_any(types, ['Unique ID', 'Health Plan ID', 'Medical Record #', 'Account Number']) THEN
                if(gentle, 'token_short', 'token_full')
            WHEN confidence = 'High' AND NOT gentle THEN 'redact'
            ELSE 'passthrough' END AS mask_action
FROM findings
