-- The intervals of the merged log built afresh, each compared with those of the stored log.
-- uses: merged_states, roster_intervals
WITH spans AS (
    SELECT
        fantasy_id,
        transaction_time AS effective_date,
        lead(transaction_time) OVER (PARTITION BY fantasy_id ORDER BY transaction_time) AS expiration_date,
        transaction_id, transaction_type, team_id, team_name, salary
    FROM merged_states
    UNION ALL BY NAME
    SELECT fantasy_id, TIMESTAMP '1901-01-01' AS effective_date, min(transaction_time) AS expiration_date
    FROM merged_states GROUP BY fantasy_id
), fresh AS (
    SELECT * FROM spans WHERE expiration_date IS NULL OR effective_date < expiration_date
)
SELECT *, true AS changed FROM (FROM fresh EXCEPT FROM roster_intervals)
UNION ALL
SELECT *, false FROM (FROM fresh INTERSECT FROM roster_intervals)
