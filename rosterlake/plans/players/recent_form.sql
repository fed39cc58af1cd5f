-- Each player's last ten games of a season against the whole season.
-- uses: season_lines
SELECT
    player_id, season,
    count(*) AS games,
    sum(total_points)::DECIMAL(28, 4) AS season_points,
    count(*) FILTER (place <= 10) AS recent_games,
    (sum(total_points) FILTER (place <= 10))::DECIMAL(28, 4) AS recent_points,
    max(game_time) AS last_game_time,
    ['cold', 'even', 'hot'][2 + sign(recent_points * games - season_points * recent_games)] AS trend
FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season ORDER BY game_time DESC, game_pk DESC) AS place
    FROM season_lines
)
GROUP BY player_id, season
