-- Pairs of team and name in which either has another partner.
-- uses: timed_rows
SELECT
    team_id, team_name,
    count(*) OVER (PARTITION BY team_id) AS names_of_team,
    count(*) OVER (PARTITION BY team_name) AS teams_of_name,
    min(transaction_time) AS first_seen,
    max(transaction_time) AS last_seen,
    (SELECT count(DISTINCT transaction_id) FROM league_transactions WHERE from_team = named.team_name) AS giving_rows
FROM timed_rows AS named
WHERE team_id IS NOT NULL AND team_name IS NOT NULL
GROUP BY team_id, team_name
QUALIFY names_of_team > 1 OR teams_of_name > 1
