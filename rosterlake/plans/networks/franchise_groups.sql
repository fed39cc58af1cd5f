-- Teams grouped by everything that they can reach through shared names.
WITH RECURSIVE names AS (
    SELECT DISTINCT team_id, team_name FROM league_transactions WHERE team_id IS NOT NULL
), reach (team_id, other) AS (
    SELECT team_id, team_id FROM names
    UNION
    SELECT reach.team_id, further.team_id
    FROM reach JOIN names ON names.team_id = reach.other JOIN names AS further USING (team_name)
)
SELECT reach.team_id, min(other) AS group_id, count(DISTINCT other) AS team_count, count(DISTINCT team_name) AS name_count
FROM reach JOIN names ON names.team_id = other
GROUP BY ALL
