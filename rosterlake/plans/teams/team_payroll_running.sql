-- Each team's ledger by day, with running roster size and payroll.
-- uses: transaction_math
SELECT
    team_id,
    transaction_date::DATE AS ledger_day,
    count(*) AS entries,
    sum(transaction_value)::BIGINT AS roster_change,
    coalesce(sum(salary_change), 0)::BIGINT AS payroll_change,
    (sum(roster_change) OVER so_far)::BIGINT AS roster_size,
    (sum(payroll_change) OVER so_far)::BIGINT AS payroll
FROM transaction_math
WHERE team_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY team_id, ledger_day
WINDOW so_far AS (PARTITION BY team_id ORDER BY ledger_day)
