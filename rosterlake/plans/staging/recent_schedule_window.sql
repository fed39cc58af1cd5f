-- The entries of games in the 30 days up to the last loaded day.
-- uses: timed_entries
SELECT DISTINCT
    entry_id, game_pk, status, game_time,
    game_time::DATE AS game_day,
    (run_date - game_day)::INTEGER AS days_back,
    strftime(game_day, '%Y%m%d') AS day_key,
    game_day + 1 AS box_score_day
FROM (SELECT *, max(partition_key) OVER () AS run_date FROM timed_entries)
WHERE run_date - game_time::DATE BETWEEN 0 AND 30
