-- Each batter's season totals and rates.
-- uses: season_lines
SELECT
    player_id, season, count(*) AS games,
    coalesce(sum(batting_at_bats), 0)::DECIMAL(28, 3) AS at_bats,
    coalesce(sum(batting_hits), 0)::DECIMAL(28, 3) AS hits,
    coalesce(sum(batting_doubles), 0)::DECIMAL(28, 3) AS doubles,
    coalesce(sum(batting_triples), 0)::DECIMAL(28, 3) AS triples,
    coalesce(sum(batting_home_runs), 0)::DECIMAL(28, 3) AS home_runs,
    coalesce(sum(batting_base_on_balls), 0)::DECIMAL(28, 3) AS walks,
    coalesce(sum(batting_hit_by_pitch), 0)::DECIMAL(28, 3) AS hit_by_pitch,
    coalesce(sum(batting_stolen_bases), 0)::DECIMAL(28, 3) AS stolen_bases,
    hits::DOUBLE / nullif(at_bats, 0) AS batting_average,
    (hits + walks + hit_by_pitch)::DOUBLE / nullif(at_bats + walks + hit_by_pitch, 0) AS on_base,
    (hits + doubles + 2 * triples + 3 * home_runs)::DOUBLE / nullif(at_bats, 0) AS slugging,
    sum(batting_points)::DECIMAL(28, 4) AS batting_points
FROM season_lines
WHERE batting_at_bats IS NOT NULL
GROUP BY player_id, season
