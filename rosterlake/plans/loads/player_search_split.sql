-- The size and the first ids of each of the six tables.
WITH outputs (output_name, wanted_list, column_count) AS (
    VALUES
        ('player_info', NULL, 21), ('player_stats', NULL, 9),
        ('batter_info', 'batter', 21), ('batter_stats', 'batter', 5),
        ('pitcher_info', 'pitcher', 21), ('pitcher_stats', 'pitcher', 5)
)
SELECT
    output_name,
    count(found) AS row_count,
    column_count,
    count(DISTINCT playerid) AS player_count,
    coalesce(min(playerid, 5), []) AS sample_player_ids
FROM outputs
LEFT JOIN (SELECT *, true AS found FROM player_search) ON wanted_list IS NULL OR wanted_list = result_list
GROUP BY output_name, column_count
