-- Every line of every usable reply with its points.
-- uses: reply_lines
WITH numbers AS (
    SELECT
        *,
        [
            if(regexp_full_match(text, ' *-?\d{1,9}(\.\d{1,3})? *'), try_cast(trim(text) AS DECIMAL(18, 3)), 0)
            FOR text IN texts
        ] AS stats
    FROM (SELECT *, [*COLUMNS('^(batting|pitching)_')] AS texts FROM reply_lines)
)
SELECT
    reply_id, line_number, game_pk, player_id,
    list_sum([
        stats[place] * [-1.0, 5.6, 2.9, 5.7, 9.4, 3.0, 3.0, 1.9, -2.8, 5.0, 2.0, -3.0, -3.0, -13.0, 5.0, 4.0][place]
        FOR place IN generate_series(1, 16)
    ])::DECIMAL(18, 4) AS total_points,
    load_time
FROM numbers
