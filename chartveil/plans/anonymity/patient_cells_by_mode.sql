-- uses: patient_cells
SELECT mode AS dataset, row_no, column_no, column_name, value
FROM patient_cells, unnest(['full', 'generalize']) AS modes(mode)
