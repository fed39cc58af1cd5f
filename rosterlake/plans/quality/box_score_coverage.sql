-- Each game of either table with its loads.
-- uses: current_entries
SELECT
    game_pk,
    CASE WHEN entry_id IS NULL THEN 'unscheduled' WHEN count(line_id) = 0 THEN 'missing' ELSE 'loaded' END AS coverage,
    status,
    entry.partition_key + 1 AS due_day,
    count(DISTINCT line_id) AS line_count,
    count(DISTINCT box_score.load_time) AS load_count,
    min(box_score.load_time)::DATE AS first_load_day,
    (first_load_day - due_day)::INTEGER AS days_late
FROM current_entries AS entry FULL JOIN box_score USING (game_pk)
WHERE game_pk IS NOT NULL
GROUP BY game_pk, entry_id, status, entry.partition_key
