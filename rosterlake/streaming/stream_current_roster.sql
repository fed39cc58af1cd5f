-- Each player's last state.
-- uses: roster_states
SELECT
    fantasy_id, transaction_id, transaction_type, transaction_time AS as_of_time,
    coalesce(team_id, -999) AS team_id, coalesce(team_name, 'FA') AS team_name, salary
FROM roster_states
QUALIFY transaction_time = max(transaction_time) OVER (PARTITION BY fantasy_id)
