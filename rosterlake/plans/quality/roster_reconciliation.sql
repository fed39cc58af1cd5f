-- Players on whom the end of the log and the league site disagree.
-- uses: roster_states
WITH in_log AS (
    SELECT fantasy_id, team_id AS log_team_id, salary AS log_salary
    FROM roster_states
    QUALIFY transaction_time = max(transaction_time) OVER (PARTITION BY fantasy_id) AND team_id IS NOT NULL
), on_site AS (
    SELECT playerid AS fantasy_id, teamid AS site_team_id, max(cost) AS site_cost
    FROM player_search
    WHERE playerid IS NOT NULL
    GROUP BY playerid, teamid
    QUALIFY teamid = min(teamid) OVER (PARTITION BY playerid)
)
SELECT
    fantasy_id,
    CASE
        WHEN site_team_id IS NULL THEN 'only_in_log'
        WHEN log_team_id IS NULL THEN 'only_on_site'
        WHEN log_team_id != site_team_id THEN 'other_team'
        ELSE 'other_salary'
    END AS difference,
    log_team_id, log_salary, site_team_id, site_cost
FROM in_log FULL JOIN on_site USING (fantasy_id)
WHERE log_team_id IS DISTINCT FROM site_team_id OR log_salary IS DISTINCT FROM site_cost
