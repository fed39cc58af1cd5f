-- Each log row with a player, a type and a time, once; holder is the team that it leaves in charge.
-- uses: timed_rows
SELECT DISTINCT
    * RENAME (player_id AS fantasy_id),
    transaction_type IN ('add', 'add (C)') AS is_add,
    transaction_type IN ('cut', 'cut (C)') AS is_cut,
    CASE WHEN NOT is_cut THEN team_id END AS holder
FROM timed_rows
WHERE player_id IS NOT NULL AND transaction_type IS NOT NULL AND transaction_time IS NOT NULL
