-- Every player line of every usable box score reply.
-- uses: normalised_objects
SELECT
    reply_id,
    game_pk,
    place AS line_number,
    try_cast(regexp_extract(fields['player_id'], '^\d{1,18}$') AS BIGINT) AS player_id,
    fields['batting_at_bats'] AS batting_at_bats,
    fields['batting_hits'] AS batting_hits,
    fields['batting_doubles'] AS batting_doubles,
    fields['batting_triples'] AS batting_triples,
    fields['batting_home_runs'] AS batting_home_runs,
    fields['batting_base_on_balls'] AS batting_base_on_balls,
    fields['batting_hit_by_pitch'] AS batting_hit_by_pitch,
    fields['batting_stolen_bases'] AS batting_stolen_bases,
    fields['batting_caught_stealing'] AS batting_caught_stealing,
    fields['pitching_innings_pitched'] AS pitching_innings_pitched,
    fields['pitching_strike_outs'] AS pitching_strike_outs,
    fields['pitching_base_on_balls'] AS pitching_base_on_balls,
    fields['pitching_hit_batsmen'] AS pitching_hit_batsmen,
    fields['pitching_home_runs'] AS pitching_home_runs,
    fields['pitching_saves'] AS pitching_saves,
    fields['pitching_holds'] AS pitching_holds,
    fetched_at AS load_time
FROM normalised_objects
WHERE source_name = 'box_replies'
