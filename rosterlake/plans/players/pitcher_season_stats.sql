-- Each pitcher's season totals under both readings of innings.
-- uses: season_lines
SELECT
    player_id, season, count(*) AS games,
    sum(3 * floor(pitching_innings_pitched) + 10 * (pitching_innings_pitched % 1))::BIGINT AS outs,
    coalesce(sum(pitching_strike_outs), 0)::DECIMAL(28, 3) AS strike_outs,
    coalesce(sum(pitching_base_on_balls), 0)::DECIMAL(28, 3) AS walks,
    coalesce(sum(pitching_home_runs), 0)::DECIMAL(28, 3) AS home_runs,
    coalesce(sum(pitching_saves), 0)::DECIMAL(28, 3) AS saves,
    coalesce(sum(pitching_holds), 0)::DECIMAL(28, 3) AS holds,
    (27 * strike_outs)::DOUBLE / nullif(outs, 0) AS strike_outs_per_nine,
    sum(pitching_points)::DECIMAL(28, 4) AS pitching_points,
    (sum(pitching_points - 5 * pitching_innings_pitched) + ((outs * 50000 + 1) // 3) * 0.0001)::DECIMAL(28, 4) AS points_in_thirds
FROM season_lines
WHERE pitching_innings_pitched >= 0 AND pitching_innings_pitched % 1 IN (0, 0.1, 0.2)
GROUP BY player_id, season
