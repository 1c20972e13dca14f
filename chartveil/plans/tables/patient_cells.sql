-- uses: patient_columns
SELECT dataset, row_no, column_no, column_name, value
FROM (FROM (SELECT patient_id AS row_no, COLUMNS(*)::VARCHAR FROM patients)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no))))
JOIN patient_columns USING (column_name)
