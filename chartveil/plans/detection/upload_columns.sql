SELECT upload_id AS dataset, mask_mode,
       generate_subscripts(column_names, 1)::INT AS column_no, unnest(column_names) AS column_name
FROM uploads
