-- The lines of each scheduled game, filed under the day after each day that lists it.
-- uses: lines_of_latest_replies
WITH games AS (
    SELECT partition_key + 1 AS partition_key, game_pk, game_date
    FROM game_schedule AS entry
    QUALIFY row_number() OVER (PARTITION BY entry.partition_key, game_pk ORDER BY load_time, entry_id) = 1
)
SELECT partition_key, game_pk, line_number, player_id, game_date, COLUMNS('^(batting|pitching)_'), load_time
FROM games JOIN lines_of_latest_replies USING (game_pk)
