-- The run metrics of each daily box score partition.
SELECT
    partition_key,
    count(*) AS row_count,
    count(*) - count(DISTINCT line_id) AS repeated_rows,
    count(DISTINCT player_id) AS player_count,
    count(DISTINCT game_pk) AS game_count,
    count(*) FILTER (player_id IS NULL) AS null_player_rows,
    count(*) FILTER (load_time::DATE > partition_key) AS late_rows,
    max(load_time) AS last_load_time,
    min(DISTINCT line_id, 5) AS sample_line_ids
FROM box_score
GROUP BY partition_key
