-- The stats that differ between the first and the latest load of a player's game.
-- uses: scored_lines
WITH weights (stat_name, weight) AS (
    VALUES
        ('batting_at_bats', -1.0), ('batting_hits', 5.6), ('batting_doubles', 2.9), ('batting_triples', 5.7),
        ('batting_home_runs', 9.4), ('batting_base_on_balls', 3.0), ('batting_hit_by_pitch', 3.0),
        ('batting_stolen_bases', 1.9), ('batting_caught_stealing', -2.8), ('pitching_innings_pitched', 5.0),
        ('pitching_strike_outs', 2.0), ('pitching_base_on_balls', -3.0), ('pitching_hit_batsmen', -3.0),
        ('pitching_home_runs', -13.0), ('pitching_saves', 5.0), ('pitching_holds', 4.0)
), compared AS (
    SELECT
        game_pk, player_id, stat_name,
        first(value ORDER BY load_time, line_id DESC) AS old_value,
        first(value ORDER BY load_time DESC, line_id DESC) AS new_value,
        max(load_time) AS corrected_at
    FROM (SELECT * EXCLUDE (batting_points, pitching_points) FROM scored_lines WHERE player_id IS NOT NULL)
        UNPIVOT INCLUDE NULLS (value FOR stat_name IN (COLUMNS('^(batting|pitching)_')))
    GROUP BY ALL
)
SELECT
    game_pk, player_id, stat_name, old_value, new_value,
    ((coalesce(new_value, 0) - coalesce(old_value, 0)) * weight)::DECIMAL(18, 4) AS points_change,
    corrected_at
FROM compared JOIN weights USING (stat_name)
WHERE old_value IS DISTINCT FROM new_value
