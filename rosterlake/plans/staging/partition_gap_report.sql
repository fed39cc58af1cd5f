-- Runs of calendar days without rows, found by listing every day.
WITH loaded AS (
    SELECT 'game_schedule' AS dataset, partition_key AS day FROM game_schedule
    UNION SELECT 'box_score', partition_key FROM box_score
), calendar AS (
    SELECT unnest(['game_schedule', 'box_score']) AS dataset, day
    FROM (SELECT unnest(generate_series(DATE '2020-01-01', max(day), INTERVAL 1 DAY))::DATE AS day FROM loaded)
), missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY dataset ORDER BY day))::INTEGER AS run
    FROM calendar ANTI JOIN loaded USING (dataset, day)
)
SELECT dataset, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS day_count
FROM missing
GROUP BY dataset, run
