-- The box scores after a refresh, given the refreshed schedule. Fetched lines rank above stored ones.
-- uses: box_score_daily_load
SELECT *, false AS fetched FROM box_score ANTI JOIN box_score_daily_load USING (partition_key, game_pk)
UNION ALL BY NAME
SELECT
    * EXCLUDE (line_number),
    (SELECT coalesce(max(line_id), 0) FROM box_score)
        + row_number() OVER (ORDER BY partition_key, line_number) AS line_id,
    true AS fetched
FROM box_score_daily_load
