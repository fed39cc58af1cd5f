-- The box scores from the start of the calendar, with null words as null.
SELECT
    line_id, game_pk, player_id,
    CASE WHEN COLUMNS('game_date|batting_.*|pitching_.*|scorer_note')
        NOT IN ('', 'nan', 'NaN', 'None', '<NA>', 'NaT', 'NA', 'N/A', 'n/a', 'NULL', 'null')
        THEN COLUMNS('game_date|batting_.*|pitching_.*|scorer_note')
    END AS '\0',
    partition_key, load_time,
    date_trunc('month', partition_key)::DATE AS month
FROM box_score
WHERE partition_key >= DATE '2020-01-01'
