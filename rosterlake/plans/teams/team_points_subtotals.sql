-- The cube of season, team and game type.
-- uses: rostered_game_log
SELECT
    grouping(season, team_id, game_type)::INTEGER AS total_level,
    season, team_id, game_type,
    count(*) AS games,
    count(DISTINCT player_id) AS players,
    sum(total_points)::DECIMAL(28, 4) AS total_points
FROM (SELECT *, year(game_time)::INTEGER AS season FROM rostered_game_log)
GROUP BY CUBE (season, team_id, game_type)
HAVING games > 0
