-- Monthly counts of schedule and box scores after both have taken in the fetched replies.
-- uses: schedule_backfill, lines_of_latest_replies
WITH fetched AS (
    SELECT partition_key, game_pk, player_id
    FROM (SELECT DISTINCT partition_key + 1 AS partition_key, game_pk FROM schedule_backfill)
    JOIN lines_of_latest_replies USING (game_pk)
), staged AS (
    SELECT 'schedule' AS dataset, partition_key, game_pk, NULL AS player_id FROM schedule_backfill
    UNION ALL
    SELECT 'box_score', * FROM fetched
    UNION ALL
    SELECT 'box_score', partition_key, game_pk, player_id
    FROM box_score ANTI JOIN fetched USING (partition_key, game_pk)
)
SELECT
    dataset,
    date_trunc('month', partition_key)::DATE AS month,
    count(*) AS row_count,
    count(DISTINCT game_pk) AS game_count,
    if(dataset = 'box_score', count(DISTINCT player_id), NULL) AS player_count
FROM staged
WHERE partition_key >= DATE '2020-01-01'
GROUP BY dataset, month
