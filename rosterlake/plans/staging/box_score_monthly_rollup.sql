-- What each monthly box score partition holds.
SELECT
    date_trunc('month', partition_key)::DATE AS month,
    count(DISTINCT partition_key) AS day_count,
    count(*) AS row_count,
    count(DISTINCT player_id) AS player_count,
    count(DISTINCT game_pk) AS game_count
FROM box_score
WHERE partition_key >= DATE '2020-01-01'
GROUP BY ALL
