-- The games of each day's latest fetch that start on that day.
-- uses: normalised_objects
SELECT
    reply_id,
    place AS entry_number,
    try_cast(regexp_extract(fields['game_pk'], '^\d{1,18}$') AS BIGINT) AS game_pk,
    try_cast(fields['game_date'] AS TIMESTAMP) AS game_date,
    fields['game_type'] AS game_type,
    fields['season'] AS season,
    fields['game_number'] AS game_number,
    fields['status'] AS status,
    try_cast(regexp_extract(fields['venue_id'], '^\d{1,18}$') AS BIGINT) AS venue_id,
    request_date AS partition_key,
    fetched_at AS load_time
FROM normalised_objects
SEMI JOIN (SELECT request_date, max(fetched_at) AS fetched_at FROM schedule_replies GROUP BY ALL)
    USING (request_date, fetched_at)
WHERE regexp_full_match(fields['game_date'], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|\+00:00)?')
    AND game_date::DATE = request_date
