-- The fetched days, and the stored days that were not fetched.
-- uses: schedule_daily_load, timed_entries
SELECT partition_key, game_pk, game_date, game_type, season, game_number, status, venue_id, load_time, true AS backfilled
FROM schedule_daily_load
UNION ALL
SELECT partition_key, game_pk, game_time, game_type, season, game_number, status, venue_id, load_time, false
FROM timed_entries ANTI JOIN schedule_daily_load USING (partition_key)
