-- Each season's teams by the points of the players they held.
-- uses: lines_with_holder
SELECT
    season, team_id,
    count(*) AS games,
    count(DISTINCT player_id) AS players,
    sum(batting_points)::DECIMAL(28, 4) AS batting_points,
    sum(pitching_points)::DECIMAL(28, 4) AS pitching_points,
    sum(total_points)::DECIMAL(28, 4) AS total_points,
    (rank() OVER (PARTITION BY season ORDER BY sum(total_points) DESC))::INTEGER AS standing,
    (max(sum(total_points)) OVER (PARTITION BY season) - sum(total_points))::DECIMAL(28, 4) AS points_behind
FROM lines_with_holder
WHERE team_id IS NOT NULL
GROUP BY season, team_id
