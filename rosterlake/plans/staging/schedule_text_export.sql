-- The schedule with every column as text.
SELECT
    COLUMNS(* EXCLUDE (load_time))::VARCHAR,
    replace(strftime(load_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS load_time,
    strftime(partition_key, '%Y%m%d') AS file_key
FROM game_schedule
