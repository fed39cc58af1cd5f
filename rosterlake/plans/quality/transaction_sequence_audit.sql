-- Valid rows that contradict who held the player just before.
-- uses: valid_transactions
SELECT
    transaction_id, fantasy_id, transaction_time, transaction_type, team_id, previous_team_id,
    CASE
        WHEN is_add AND previous_team_id IS NOT NULL THEN 'add_while_held'
        WHEN (is_cut OR transaction_type IN ('move', 'increase')) AND previous_team_id IS NULL THEN 'not_held'
        WHEN (is_cut OR transaction_type = 'increase') AND team_id != previous_team_id THEN 'wrong_team'
        WHEN transaction_type = 'move' AND team_id = previous_team_id THEN 'move_to_self'
    END AS problem
FROM (
    SELECT *, lag(holder) OVER (PARTITION BY fantasy_id ORDER BY transaction_time, transaction_id) AS previous_team_id
    FROM valid_transactions
)
WHERE problem IS NOT NULL
