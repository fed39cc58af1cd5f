-- Each line once, with the team that held the player at game time.
-- uses: scored_lines, main_fantasy_ids, roster_states
SELECT line_id, game_pk, player_id, game_time, total_points, team_id, if(team_id IS NULL, NULL, salary) AS salary
FROM scored_lines
LEFT JOIN main_fantasy_ids AS id USING (player_id)
LEFT JOIN roster_states AS state ON state.fantasy_id = id.fantasy_id AND transaction_time <= game_time
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY transaction_time DESC) = 1
