-- The held players at the start of each month that has a valid row.
-- uses: roster_states
WITH deciding AS (
    SELECT snapshot_day, fantasy_id, team_id, team_name, salary, transaction_time AS as_of_time
    FROM (SELECT DISTINCT date_trunc('month', transaction_time)::DATE AS snapshot_day FROM roster_states)
    JOIN roster_states ON transaction_time <= snapshot_day
    QUALIFY transaction_time = max(transaction_time) OVER (PARTITION BY snapshot_day, fantasy_id)
)
SELECT *, coalesce(sum(salary) OVER (PARTITION BY snapshot_day, team_id), 0)::BIGINT AS team_payroll
FROM deciding
WHERE team_id IS NOT NULL
