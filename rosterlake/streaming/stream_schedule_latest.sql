-- Each game's latest entry and first load time.
-- uses: current_entries
SELECT game_pk, entry_id, game_time, status, game_type, season, load_time, first_load_time
FROM current_entries
JOIN (SELECT game_pk, min(load_time) AS first_load_time FROM game_schedule GROUP BY game_pk) USING (game_pk)
