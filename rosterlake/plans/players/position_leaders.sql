-- The top ten of each season and position.
-- uses: season_lines, position_codes
SELECT
    season, position_code, player_id,
    count(*) AS games,
    sum(total_points)::DECIMAL(28, 4) AS total_points,
    (rank() OVER (PARTITION BY season, position_code ORDER BY sum(total_points) DESC))::INTEGER AS position_rank
FROM season_lines JOIN (SELECT DISTINCT pro_id, position_code FROM position_codes) ON pro_id = player_id
GROUP BY season, position_code, player_id
QUALIFY position_rank <= 10
