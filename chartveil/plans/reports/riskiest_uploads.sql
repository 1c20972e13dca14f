-- uses: upload_scores
SELECT department,
       (row_number() OVER (PARTITION BY department ORDER BY deductions DESC, flagged_cells DESC, upload_id))::INT
           AS risk_rank,
       upload_id, deductions, flagged_cells
FROM upload_scores WHERE deductions > 0 QUALIFY risk_rank <= 3
