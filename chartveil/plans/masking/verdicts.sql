SELECT upload_id AS dataset, column_no, category AS verdict FROM column_reviews WHERE category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upload_id, column_no ORDER BY reviewed_at DESC, review_id DESC) = 1
