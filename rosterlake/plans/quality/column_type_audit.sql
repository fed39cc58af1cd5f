-- The values of each text column of the game data, counted by kind.
WITH cells AS (
    SELECT 'box_score' AS table_name, column_name, value
    FROM box_score UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('game_date|batting_|pitching_|scorer_note')))
    UNION ALL
    SELECT 'game_schedule', column_name, value
    FROM game_schedule UNPIVOT INCLUDE NULLS (value FOR column_name IN (game_date, game_type, season, game_number, status))
), kinds AS (
    SELECT
        *,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN value IN ('', 'nan', 'NaN', 'None', '<NA>', 'NaT', 'NA', 'N/A', 'n/a', 'NULL', 'null') THEN 'word'
            WHEN regexp_full_match(value, ' *-?\d{1,9}(\.0{1,3})? *') THEN 'whole'
            WHEN regexp_full_match(value, ' *-?\d{1,9}\.\d{1,3} *') THEN 'fraction'
            WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|\+00:00)?')
                AND value >= '0001' AND try_cast(value AS TIMESTAMP) IS NOT NULL THEN 'time'
            ELSE 'other'
        END AS kind
    FROM cells
)
SELECT
    table_name, column_name,
    count(*) FILTER (kind = 'null') AS null_count,
    count(*) FILTER (kind = 'word') AS null_word_count,
    count(*) FILTER (kind = 'whole') AS whole_count,
    count(*) FILTER (kind = 'fraction') AS fraction_count,
    count(*) FILTER (kind = 'time') AS time_count,
    count(*) FILTER (kind = 'other') AS other_count,
    CASE
        WHEN count(*) = null_count + null_word_count THEN 'string'
        WHEN 100 * whole_count >= 99 * (count(*) - null_count - null_word_count) THEN 'bigint'
        WHEN 100 * (whole_count + fraction_count) >= 99 * (count(*) - null_count - null_word_count) THEN 'decimal'
        WHEN 100 * time_count >= 95 * (count(*) - null_count - null_word_count) THEN 'timestamp'
        ELSE 'string'
    END AS best_type
FROM kinds
GROUP BY table_name, column_name
