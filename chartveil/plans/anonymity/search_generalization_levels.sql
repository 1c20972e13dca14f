-- uses: view_patients
WITH levels AS (
    FROM unnest([1, 5, 10, 20, 40]) AS bands(band_years), unnest([3, 2, 1, 0]) AS lengths(zip_length)
), classes AS (
    SELECT band_years, zip_length, count(*) AS size FROM view_patients, levels
    GROUP BY band_years, zip_length, gender, floor(birth_year / band_years),
        if(zip_length = 0, '', left(zip_region, zip_length))
), tried AS (
    SELECT band_years, zip_length, count(size) AS class_count,
           coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS patients_below_five,
           20 * patients_below_five <= (SELECT count(*) FROM patients) AS acceptable
    FROM levels LEFT JOIN classes USING (band_years, zip_length) GROUP BY band_years, zip_length
)
SELECT *, acceptable AND NOT EXISTS (
    FROM tried AS other
    WHERE other.acceptable AND other.band_years <= tried.band_years AND other.zip_length >= tried.zip_length
      AND (other.band_years < tried.band_years OR other.zip_length > tried.zip_length)) AS finest
FROM tried
