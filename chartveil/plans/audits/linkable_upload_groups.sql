-- uses: upload_findings, masked_cells
WITH RECURSIVE held AS (
    SELECT DISTINCT dataset, stripped FROM masked_cells
    WHERE mask_action IN ('token_full', 'token_short') AND regexp_matches(stripped, '[0-9]')
), links AS (
    SELECT DISTINCT one.dataset AS a, other.dataset AS b FROM held AS one JOIN held AS other USING (stripped)
), reach(upload_id, other) AS (
    SELECT upload_id, upload_id FROM uploads
    UNION SELECT b, other FROM reach JOIN links ON a = upload_id WHERE other < b
)
SELECT upload_id, group_id, count(*) OVER same_group AS group_size,
       count(DISTINCT department) OVER same_group AS department_count
FROM (SELECT upload_id, min(other) AS group_id FROM reach GROUP BY upload_id) JOIN uploads USING (upload_id)
WINDOW same_group AS (PARTITION BY group_id)
