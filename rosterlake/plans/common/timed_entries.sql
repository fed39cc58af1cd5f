-- Every schedule row with its game time.
SELECT
    *,
    CASE WHEN regexp_full_match(game_date, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|\+00:00)?')
        AND game_date >= '0001' THEN try_cast(game_date AS TIMESTAMP)
    END AS game_time
FROM game_schedule
