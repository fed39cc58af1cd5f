-- Each player's states according to the merged log.
-- uses: transactions_merge
WITH valid AS (
    SELECT *, try_cast(transaction_date AS TIMESTAMP) AS transaction_time, transaction_type IN ('cut', 'cut (C)') AS is_cut
    FROM transactions_merge
    WHERE regexp_full_match(transaction_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}Z')
        AND transaction_date >= '0001'
        AND player_id IS NOT NULL AND transaction_type IS NOT NULL AND transaction_time IS NOT NULL
)
SELECT
    player_id AS fantasy_id, transaction_time, transaction_id, transaction_type,
    if(is_cut, NULL, team_id) AS team_id, if(is_cut, NULL, team_name) AS team_name, if(is_cut, 0, salary) AS salary
FROM valid
QUALIFY transaction_id = max(transaction_id) OVER (PARTITION BY player_id, transaction_time)
