-- Current lines with the team and salary in force at game time; a null team means free.
-- uses: current_lines, main_fantasy_ids, roster_states
SELECT line.*, id.fantasy_id, state.team_id, state.team_name, state.salary
FROM current_lines AS line
LEFT JOIN main_fantasy_ids AS id USING (player_id)
LEFT JOIN roster_states AS state
    ON state.fantasy_id = id.fantasy_id AND state.transaction_time <= line.game_time
QUALIFY row_number() OVER (PARTITION BY game_pk, player_id ORDER BY state.transaction_time DESC) = 1
