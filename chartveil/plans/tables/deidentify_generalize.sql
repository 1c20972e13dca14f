-- uses: generalized_form_columns as scanned_columns, masked_forms
FROM masked_forms
