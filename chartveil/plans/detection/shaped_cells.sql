-- uses: white_space
-- The non-missing scanned_cells, numbered per column, with the categories whose shape they have.
SELECT *, row_number() OVER (PARTITION BY dataset, column_no ORDER BY row_no) AS sample_no,
       list_filter([
           if(regexp_full_match(plain, '\p{Nd}{3}-\p{Nd}{2}-\p{Nd}{4}'), 'SSN', NULL),
           if(regexp_full_match(plain,
               '\(\p{Nd}{3}\) ?\p{Nd}{3}-\p{Nd}{4}|\p{Nd}{3}[-. ]\p{Nd}{3}[-. ]\p{Nd}{4}|\+?1? ?\p{Nd}{10}'),
              'Phone/Fax', NULL),
           if(regexp_full_match(plain, '[\pL\pN_.%+\-]+@[\pL\pN_.\-]+\.[a-zA-Z]{2,}'), 'Email', NULL),
           if(regexp_full_match(plain,
               '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}|(\p{Nd}{1,2}/){2}\p{Nd}{4}|(\p{Nd}{1,2}-){2}\p{Nd}{4}'), 'Date', NULL),
           if(regexp_full_match(plain, '\p{Nd}{5}(-\p{Nd}{4})?'), 'ZIP', NULL),
           if(regexp_full_match(plain, '(\p{Nd}{1,3}\.){3}\p{Nd}{1,3}'), 'IP Address', NULL),
           if(regexp_full_match(plain, 'https?://[^ ]+'), 'URL', NULL)
       ], lambda category: category IS NOT NULL) AS shapes
FROM (
    SELECT *, translate(trim(value, (FROM white_space)), (FROM white_space), repeat(' ', 29)) AS plain
    FROM scanned_cells WHERE value IS NOT NULL
)
