-- Each month's twenty best among listed players whom nobody held.
-- uses: lines_with_holder
SELECT
    date_trunc('month', game_time)::DATE AS month,
    (row_number() OVER (PARTITION BY month ORDER BY sum(total_points) DESC, player_id))::INTEGER AS place,
    player_id, fantasy_id,
    count(*) AS games,
    sum(total_points)::DECIMAL(28, 4) AS total_points
FROM lines_with_holder
WHERE game_time IS NOT NULL AND fantasy_id IS NOT NULL AND team_id IS NULL
GROUP BY month, player_id, fantasy_id
QUALIFY place <= 20
