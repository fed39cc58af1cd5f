-- Runs of a player's consecutive states with one team.
-- uses: roster_states
WITH runs AS (
    SELECT
        *,
        lead(transaction_time) OVER player AS next_time,
        lead(transaction_type) OVER player AS next_type,
        row_number() OVER player - row_number() OVER (PARTITION BY fantasy_id, team_id ORDER BY transaction_time) AS run
    FROM roster_states
    WINDOW player AS (PARTITION BY fantasy_id ORDER BY transaction_time)
)
SELECT
    fantasy_id,
    min(transaction_time) AS stint_start,
    arg_max_null(next_time, transaction_time) AS stint_end,
    team_id,
    arg_min(transaction_type, transaction_time) AS started_by,
    arg_max_null(next_type, transaction_time) AS ended_by,
    arg_min_null(salary, transaction_time) AS first_salary,
    arg_max_null(salary, transaction_time) AS last_salary,
    count(*) AS transactions
FROM runs
WHERE team_id IS NOT NULL
GROUP BY fantasy_id, team_id, run
