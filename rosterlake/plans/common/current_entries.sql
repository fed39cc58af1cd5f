-- The latest schedule entry of each game.
-- uses: timed_entries
SELECT *
FROM timed_entries
QUALIFY row_number() OVER (PARTITION BY game_pk ORDER BY load_time DESC, entry_id DESC) = 1
