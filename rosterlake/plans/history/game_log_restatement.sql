-- The games whose team or salary differs between the stored and the merged log.
-- uses: rostered_game_log, merged_states
SELECT * FROM (
    SELECT
        game_pk, player_id, game_time,
        game.team_id AS old_team_id, coalesce(state.team_id, -999) AS new_team_id,
        game.salary AS old_salary, state.salary AS new_salary, total_points
    FROM rostered_game_log AS game
    LEFT JOIN merged_states AS state ON state.fantasy_id = game.fantasy_id AND transaction_time <= game_time
    QUALIFY row_number() OVER (PARTITION BY game_pk, player_id ORDER BY transaction_time DESC) = 1
)
WHERE old_team_id != new_team_id OR old_salary IS DISTINCT FROM new_salary
