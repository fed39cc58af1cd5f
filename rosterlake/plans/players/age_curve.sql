-- Points per game by role and age.
-- uses: role_lines
WITH birthdays AS (
    SELECT pro_id AS player_id, min(try_cast(birthday AS DATE)) AS born
    FROM player_universe
    WHERE regexp_full_match(birthday, '\d{4}-\d\d-\d\d') AND birthday >= '0001'
    GROUP BY pro_id
)
SELECT
    player_role,
    (season - year(born) - (strftime(game_time, '%m%d') < strftime(born, '%m%d'))::INTEGER)::INTEGER AS age,
    count(DISTINCT player_id) AS players,
    count(*) AS games,
    sum(points)::DECIMAL(28, 4) AS total_points,
    avg(points) AS points_per_game
FROM role_lines JOIN birthdays USING (player_id)
WHERE born IS NOT NULL
GROUP BY ALL
