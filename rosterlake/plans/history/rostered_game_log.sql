-- Each current line with its game type, team and salary.
-- uses: lines_with_holder, current_entries
SELECT
    game_pk, player_id, line.game_time, game_type, fantasy_id,
    coalesce(team_id, -999) AS team_id, coalesce(team_name, 'FA') AS team_name, salary, total_points
FROM lines_with_holder AS line LEFT JOIN current_entries USING (game_pk)
