-- A player's team and salary from each instant on at which they were set.
-- uses: valid_transactions
SELECT
    fantasy_id, transaction_time, transaction_id, transaction_type,
    holder AS team_id,
    if(is_cut, NULL, team_name) AS team_name,
    if(is_cut, 0, salary) AS salary
FROM valid_transactions
QUALIFY transaction_id = max(transaction_id) OVER (PARTITION BY fantasy_id, transaction_time)
