-- Every box score row with its game time, its stats as numbers, and its points.
WITH typed AS (
    SELECT
        game_pk, player_id, line_id, load_time, partition_key,
        CASE WHEN regexp_full_match(game_date, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|\+00:00)?')
            AND game_date >= '0001' THEN try_cast(game_date AS TIMESTAMP)
        END AS game_time,
        CASE WHEN regexp_full_match(COLUMNS('^(batting|pitching)_.*'), ' *-?\d{1,9}(\.\d{1,3})? *')
            THEN try_cast(trim(COLUMNS('^(batting|pitching)_.*')) AS DECIMAL(18, 3))
        END AS '\0'
    FROM box_score
)
SELECT
    *,
    (
        -1.0 * coalesce(batting_at_bats, 0) + 5.6 * coalesce(batting_hits, 0)
        + 2.9 * coalesce(batting_doubles, 0) + 5.7 * coalesce(batting_triples, 0)
        + 9.4 * coalesce(batting_home_runs, 0) + 3.0 * coalesce(batting_base_on_balls, 0)
        + 3.0 * coalesce(batting_hit_by_pitch, 0) + 1.9 * coalesce(batting_stolen_bases, 0)
        - 2.8 * coalesce(batting_caught_stealing, 0)
    )::DECIMAL(18, 4) AS batting_points,
    (
        5.0 * coalesce(pitching_innings_pitched, 0) + 2.0 * coalesce(pitching_strike_outs, 0)
        - 3.0 * coalesce(pitching_base_on_balls, 0) - 3.0 * coalesce(pitching_hit_batsmen, 0)
        - 13.0 * coalesce(pitching_home_runs, 0) + 5.0 * coalesce(pitching_saves, 0)
        + 4.0 * coalesce(pitching_holds, 0)
    )::DECIMAL(18, 4) AS pitching_points,
    (batting_points + pitching_points)::DECIMAL(18, 4) AS total_points
FROM typed
