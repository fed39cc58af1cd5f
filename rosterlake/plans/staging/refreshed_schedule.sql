-- The schedule after a refresh. Fetched entries rank above stored ones.
-- uses: schedule_daily_load
SELECT * FROM game_schedule ANTI JOIN schedule_daily_load USING (partition_key)
UNION ALL BY NAME
SELECT
    * EXCLUDE (reply_id, entry_number) REPLACE (game_date::VARCHAR AS game_date),
    (SELECT coalesce(max(entry_id), 0) FROM game_schedule)
        + row_number() OVER (ORDER BY reply_id, entry_number) AS entry_id
FROM schedule_daily_load
