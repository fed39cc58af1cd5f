-- Salaries of adds by month and position.
-- uses: valid_transactions, position_codes
SELECT
    date_trunc('month', transaction_time)::DATE AS month, position_code,
    count(*) AS adds,
    sum(salary)::BIGINT AS total_salary,
    quantile_cont(salary::DOUBLE, 0.5) AS median_salary,
    quantile_cont(salary::DOUBLE, 0.9) AS p90_salary,
    max(salary) AS max_salary
FROM valid_transactions LEFT JOIN (SELECT DISTINCT fantasy_id, position_code FROM position_codes) USING (fantasy_id)
WHERE is_add AND salary IS NOT NULL
GROUP BY ALL
