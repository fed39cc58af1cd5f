-- The lines that break a rule, with all their reasons.
-- uses: scored_lines
WITH texts AS (
    SELECT DISTINCT line_id, [*COLUMNS('^(batting|pitching)_')] AS texts FROM box_score
), numbers AS (
    SELECT DISTINCT *, [*COLUMNS('^(batting|pitching)_')] AS numbers
    FROM (SELECT * EXCLUDE (batting_points, pitching_points) FROM scored_lines)
), judged AS (
    SELECT
        *,
        [
            text FOR text IN texts
            IF text NOT IN ('', 'nan', 'NaN', 'None', '<NA>', 'NaT', 'NA', 'N/A', 'n/a', 'NULL', 'null')
        ] AS given,
        [
            if(game_time IS NULL, 'bad_date', NULL),
            if(abs(pitching_innings_pitched) % 1 NOT IN (0, 0.1, 0.2), 'bad_innings', NULL),
            if(len(given) > list_count(numbers), 'bad_number', NULL),
            if(batting_doubles + batting_triples + batting_home_runs > batting_hits, 'extra_bases_over_hits', NULL),
            if(batting_hits > batting_at_bats, 'hits_over_at_bats', NULL),
            if(list_min(numbers) < 0, 'negative_stat', NULL),
            if(player_id IS NULL, 'no_player', NULL)
        ] AS findings
    FROM numbers JOIN texts USING (line_id)
)
SELECT line_id, game_pk, player_id, partition_key, [rule FOR rule IN findings IF rule IS NOT NULL] AS reasons
FROM judged
WHERE list_count(findings) > 0
