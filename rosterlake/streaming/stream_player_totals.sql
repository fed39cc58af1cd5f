-- Each player's season totals over current lines.
-- uses: season_lines
SELECT player_id, season, count(*) AS games, sum(total_points)::DECIMAL(28, 4) AS total_points, max(game_time) AS last_game_time
FROM season_lines
GROUP BY ALL
