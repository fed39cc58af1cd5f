-- The schedule from the start of the calendar, with null words as null.
SELECT
    entry_id, game_pk,
    CASE WHEN COLUMNS('game_date|game_type|season|game_number|status')
        NOT IN ('', 'nan', 'NaN', 'None', '<NA>', 'NaT', 'NA', 'N/A', 'n/a', 'NULL', 'null')
        THEN COLUMNS('game_date|game_type|season|game_number|status')
    END AS '\0',
    venue_id, partition_key, load_time,
    date_trunc('month', partition_key)::DATE AS month
FROM game_schedule
WHERE partition_key >= DATE '2020-01-01'
