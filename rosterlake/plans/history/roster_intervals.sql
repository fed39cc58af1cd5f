-- Each state until the next one, after an opening interval per player.
-- uses: roster_states
SELECT * FROM (
    SELECT
        fantasy_id,
        transaction_time AS effective_date,
        lead(transaction_time) OVER (PARTITION BY fantasy_id ORDER BY transaction_time) AS expiration_date,
        transaction_id, transaction_type, team_id, team_name, salary
    FROM roster_states
    UNION ALL BY NAME
    SELECT fantasy_id, TIMESTAMP '1901-01-01' AS effective_date, min(transaction_time) AS expiration_date
    FROM roster_states GROUP BY fantasy_id
)
WHERE expiration_date IS NULL OR effective_date < expiration_date
