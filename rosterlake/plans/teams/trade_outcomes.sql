-- Each side of each trade with its new players' points of the next 90 days.
-- uses: valid_transactions, season_lines, main_fantasy_ids
WITH received AS (
    SELECT * FROM valid_transactions
    WHERE transaction_type = 'move' AND trade_id IS NOT NULL AND team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id, team_id, fantasy_id ORDER BY transaction_time, transaction_id) = 1
), per_player AS (
    SELECT trade_id, team_id, received.fantasy_id, transaction_time, salary, count(game_pk) AS games, sum(total_points) AS points
    FROM received
    LEFT JOIN (season_lines JOIN main_fantasy_ids AS id USING (player_id))
        ON id.fantasy_id = received.fantasy_id
        AND game_time >= transaction_time AND game_time < transaction_time + INTERVAL 90 DAY
    GROUP BY ALL
)
SELECT
    trade_id, team_id,
    min(transaction_time) AS trade_time,
    count(*) AS players,
    coalesce(sum(salary), 0)::BIGINT AS salary_received,
    sum(games)::BIGINT AS games,
    coalesce(sum(points), 0)::DECIMAL(28, 4) AS points_after,
    (2 * points_after - sum(points_after) OVER (PARTITION BY trade_id))::DECIMAL(28, 4) AS net_points
FROM per_player
GROUP BY trade_id, team_id
