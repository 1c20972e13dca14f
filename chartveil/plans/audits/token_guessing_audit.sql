-- uses: white_space
-- Here the dictionary of candidate tokens is really built.
WITH guesses AS (
    SELECT 'member_id' AS id_column, sha256('MEM' || n) AS token FROM range(100000, 1000000) AS numbers(n)
    UNION ALL SELECT 'group_number', sha256('GRP' || n) FROM range(1000, 10000) AS numbers(n)
), issued AS (
    SELECT insurance_provider, id_column, sha256(trim(value, (FROM white_space))) AS token
    FROM insurance UNPIVOT (value FOR id_column IN (member_id, group_number))
)
SELECT insurance_provider, id_column, count(DISTINCT issued.token) AS token_count,
       count(DISTINCT guesses.token) AS guessable_tokens, count(guesses.token) AS guessable_rows,
       guessable_tokens / token_count AS guessable_share
FROM issued LEFT JOIN guesses USING (id_column, token) GROUP BY insurance_provider, id_column
