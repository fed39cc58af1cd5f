-- One row per listing and position code.
SELECT fantasy_id, pro_id, upper(trim(piece, ' ')) AS position_code
FROM (SELECT *, unnest(string_split(positions, '/')) AS piece FROM player_universe)
WHERE position_code != ''
