-- The latest line of each game and known player.
-- uses: scored_lines
SELECT *, year(game_time)::INTEGER AS season
FROM scored_lines
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_pk, player_id ORDER BY load_time DESC, line_id DESC) = 1
