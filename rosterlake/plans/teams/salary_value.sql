-- Points per dollar by season, team and player.
-- uses: lines_with_holder
SELECT
    season, team_id, player_id,
    count(*) AS games,
    sum(total_points)::DECIMAL(28, 4) AS total_points,
    sum(salary)::BIGINT AS salary_games,
    avg(salary) AS average_salary,
    sum(total_points) / avg(salary) AS points_per_dollar
FROM lines_with_holder
WHERE team_id IS NOT NULL AND salary > 0
GROUP BY ALL
