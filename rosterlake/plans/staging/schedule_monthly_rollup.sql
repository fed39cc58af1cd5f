-- What each monthly schedule partition holds.
SELECT
    date_trunc('month', partition_key)::DATE AS month,
    count(DISTINCT partition_key) AS day_count,
    count(*) AS row_count,
    count(DISTINCT game_pk) AS game_count,
    min(load_time) AS first_load_time,
    max(load_time) AS last_load_time
FROM game_schedule
WHERE partition_key >= DATE '2020-01-01'
GROUP BY ALL
