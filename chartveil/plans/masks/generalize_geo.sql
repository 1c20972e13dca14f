-- uses: white_space
SELECT form_no, column_name, if(column_name = 'city' OR place IS NULL, trim(place, (FROM white_space)),
       'REDACTED') AS masked
FROM intake_forms UNPIVOT INCLUDE NULLS (place FOR column_name IN (street_address, city, county))
