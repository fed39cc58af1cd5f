-- Per game the latest of the stored and the fetched entries; the stored one wins a tie.
-- uses: current_entries, schedule_daily_load
WITH candidates AS (
    SELECT * REPLACE (game_time AS game_date), true AS is_stored FROM current_entries
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM schedule_daily_load
)
SELECT
    game_pk, game_date, game_type, season, game_number, status, venue_id, partition_key, load_time,
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY game_pk) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM candidates
WHERE game_pk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_pk ORDER BY load_time DESC, is_stored DESC, reply_id DESC, entry_number DESC) = 1
