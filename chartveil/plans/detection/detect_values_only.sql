-- uses: upload_findings, masked_cells
WITH sample AS (
    SELECT dataset, column_no, translate(trim(masked, (FROM white_space)), (FROM white_space), repeat(' ', 29)) AS plain
    FROM masked_cells WHERE masked IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, column_no ORDER BY row_no) <= 50
), hits AS (
    SELECT dataset, column_no, concat_ws(', ',
        if(avg(regexp_full_match(plain, '\p{Nd}{3}-\p{Nd}{2}-\p{Nd}{4}')::INT) >= 0.5, 'SSN', NULL),
        if(avg(regexp_full_match(plain,
            '\(\p{Nd}{3}\) ?\p{Nd}{3}-\p{Nd}{4}|\p{Nd}{3}[-. ]\p{Nd}{3}[-. ]\p{Nd}{4}|\+?1? ?\p{Nd}{10}')::INT)
           >= 0.5, 'Phone/Fax', NULL),
        if(avg(regexp_full_match(plain, '[\pL\pN_.%+\-]+@[\pL\pN_.\-]+\.[a-zA-Z]{2,}')::INT) >= 0.5, 'Email', NULL),
        if(avg(regexp_full_match(plain,
            '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}|(\p{Nd}{1,2}/){2}\p{Nd}{4}|(\p{Nd}{1,2}-){2}\p{Nd}{4}')::INT)
           >= 0.5, 'Date', NULL),
        if(avg(regexp_full_match(plain, '\p{Nd}{5}(-\p{Nd}{4})?')::INT) >= 0.5, 'ZIP', NULL),
        if(avg(regexp_full_match(plain, '(\p{Nd}{1,3}\.){3}\p{Nd}{1,3}')::INT) >= 0.5, 'IP Address', NULL),
        if(avg(regexp_full_match(plain, 'https?://[^ ]+')::INT) >= 0.5, 'URL', NULL)) AS found
    FROM sample GROUP BY ALL
)
SELECT dataset AS upload_id, column_no, coalesce(found, '') AS phi_types,
       if(phi_types = '', 'Low', 'Medium') AS confidence, phi_types <> '' AS flagged,
       greatest(0, 100 - 5 * count(nullif(found, '')) OVER (PARTITION BY dataset))::INT AS measured_score
FROM scanned_columns LEFT JOIN hits USING (dataset, column_no)
