-- Each line with the player's trailing 30 days and season so far.
-- uses: season_lines
SELECT
    game_pk, player_id, game_time, total_points,
    count(*) OVER recent AS games_30d,
    (sum(total_points) OVER recent)::DECIMAL(28, 4) AS points_30d,
    (sum(total_points) OVER (PARTITION BY player_id, season ORDER BY game_time))::DECIMAL(28, 4) AS season_points
FROM season_lines
WINDOW recent AS (PARTITION BY player_id ORDER BY epoch_us(game_time) RANGE 30 * 86400000000 - 1 PRECEDING)
