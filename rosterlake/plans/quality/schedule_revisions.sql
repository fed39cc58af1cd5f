-- The fields of each entry that differ from the game's entry before it.
-- uses: timed_entries
WITH fields AS (
    SELECT
        entry_id, game_pk, load_time,
        unnest(['game_date', 'game_type', 'season', 'game_number', 'status', 'venue_id']) AS field_name,
        unnest([game_date, game_type, season, game_number, status, venue_id::VARCHAR]) AS shown,
        unnest([game_time::VARCHAR, game_type, season, game_number, status, venue_id::VARCHAR]) AS compared
    FROM (SELECT DISTINCT * FROM timed_entries WHERE game_pk IS NOT NULL)
)
SELECT entry_id, field_name, game_pk, load_time, lag(shown) OVER loads AS old_value, shown AS new_value
FROM fields
WINDOW loads AS (PARTITION BY game_pk, field_name ORDER BY load_time, entry_id)
QUALIFY row_number() OVER loads > 1 AND lag(compared) OVER loads IS DISTINCT FROM compared
