-- The least fantasy id listed with each pro id.
SELECT pro_id AS player_id, min(fantasy_id) AS fantasy_id
FROM player_universe
WHERE pro_id IS NOT NULL AND fantasy_id IS NOT NULL
GROUP BY pro_id
