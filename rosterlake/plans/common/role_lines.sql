-- Each line once per role that it shows, with the points of that role.
-- uses: season_lines
SELECT *, 'batter' AS player_role, batting_points AS points
FROM season_lines WHERE batting_at_bats IS NOT NULL
UNION ALL
SELECT *, 'pitcher', pitching_points
FROM season_lines WHERE pitching_innings_pitched IS NOT NULL
