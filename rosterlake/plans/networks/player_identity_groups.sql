-- Fantasy ids grouped by everything that they can reach through shared outside ids.
WITH RECURSIVE ids AS (
    SELECT * FROM (
        SELECT fantasy_id, unnest([1, 2, 3]) AS kind, unnest([pro_id::VARCHAR, fg_id, fg_minor_id]) AS id FROM player_universe
    )
    WHERE fantasy_id IS NOT NULL AND id NOT IN ('', 'nan', 'NaN', 'None', '<NA>', 'NaT', 'NA', 'N/A', 'n/a', 'NULL', 'null')
), reach (fantasy_id, other) AS (
    SELECT fantasy_id, fantasy_id FROM player_universe
    UNION
    SELECT reach.fantasy_id, further.fantasy_id
    FROM reach JOIN ids ON ids.fantasy_id = reach.other JOIN ids AS further USING (kind, id)
)
SELECT reach.fantasy_id, min(other) AS person_id, count(DISTINCT other) AS listing_count, min(pro_id) AS person_pro_id
FROM reach JOIN player_universe ON player_universe.fantasy_id = other
GROUP BY ALL
