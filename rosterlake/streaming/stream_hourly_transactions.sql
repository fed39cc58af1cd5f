-- Distinct transactions per hour and kind.
-- uses: timed_rows
SELECT
    date_trunc('hour', transaction_time) AS hour_start,
    if(transaction_type IN ('add', 'add (C)', 'cut', 'cut (C)', 'move', 'increase'), replace(transaction_type, ' (C)', ''), 'other') AS kind,
    count(*) AS transactions,
    coalesce(sum(salary), 0)::BIGINT AS total_salary,
    max(salary) AS max_salary
FROM (SELECT DISTINCT * FROM timed_rows)
WHERE transaction_time >= TIMESTAMP '2020-01-01'
GROUP BY ALL
