-- Each player's season under each scheme, with their rank in it.
-- uses: season_lines
WITH earned AS (
    SELECT scheme, season, player_id, sum(amount * weight) AS points
    FROM (SELECT * EXCLUDE (batting_points, pitching_points) FROM season_lines)
        UNPIVOT (amount FOR stat IN (COLUMNS('^(batting|pitching)_')))
    JOIN scoring_schemes USING (stat)
    GROUP BY ALL
), wanted AS (
    SELECT
        unnest((SELECT list(DISTINCT scheme) FROM scoring_schemes)) AS scheme,
        season, player_id, sum(total_points)::DECIMAL(28, 4) AS league_points
    FROM season_lines
    GROUP BY season, player_id
)
SELECT
    scheme, season, player_id,
    coalesce(points, 0)::DECIMAL(28, 4) AS scheme_points,
    rank() OVER (PARTITION BY scheme, season ORDER BY scheme_points DESC) AS scheme_rank,
    league_points
FROM wanted LEFT JOIN earned USING (scheme, season, player_id)
