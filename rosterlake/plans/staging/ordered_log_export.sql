-- Each transaction once, numbered in one global order.
-- uses: timed_rows
SELECT
    transaction_id,
    row_number() OVER (ORDER BY transaction_time NULLS LAST, player_id NULLS LAST, transaction_id) AS sequence_number,
    transaction_time, player_id, transaction_type, team_id, salary
FROM (SELECT DISTINCT * FROM timed_rows)
