-- Runs of at least five games with a hit.
-- uses: season_lines
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY player_id ORDER BY game_time DESC, game_pk DESC) AS from_end,
        row_number() OVER (PARTITION BY player_id, batting_hits > 0 ORDER BY game_time DESC, game_pk DESC) AS among_alike
    FROM season_lines
    WHERE batting_hits IS NOT NULL AND batting_at_bats > 0
)
SELECT
    player_id,
    arg_max(game_pk, from_end) AS first_game_pk,
    min(game_time) AS start_time,
    max(game_time) AS end_time,
    count(*) AS games,
    sum(batting_hits)::DECIMAL(28, 3) AS hits,
    min(from_end) = 1 AS is_active
FROM numbered
WHERE batting_hits > 0
GROUP BY player_id, from_end - among_alike
HAVING games >= 5
