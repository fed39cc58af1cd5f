-- Each feed's replies per day, by outcome, from its first day to the last day of any feed.
-- uses: normalised_objects, listing_records
WITH replies AS (
    SELECT 'schedule_replies' AS source_name, reply_id, fetched_at, body FROM schedule_replies
    UNION ALL SELECT 'box_replies', reply_id, fetched_at, body FROM box_replies
    UNION ALL SELECT 'transaction_replies', reply_id, fetched_at, body FROM transaction_replies
    UNION ALL SELECT 'game_type_replies', reply_id, fetched_at, body FROM game_type_replies
), outcomes AS (
    SELECT
        source_name,
        fetched_at::DATE AS fetch_day,
        if(source_name IN ('schedule_replies', 'box_replies'), accepted, parsed) AS loaded,
        CASE
            WHEN loaded > 0 THEN 'usable'
            WHEN parsed > 0 THEN 'clashing'
            WHEN regexp_full_match(body, '\s*\[\s*\]\s*') THEN 'empty'
            ELSE 'failed'
        END AS outcome
    FROM replies
    LEFT JOIN (SELECT source_name, reply_id, count(*) AS parsed FROM reply_objects GROUP BY ALL) USING (source_name, reply_id)
    LEFT JOIN (SELECT source_name, reply_id, count(*) AS accepted FROM normalised_objects GROUP BY ALL) USING (source_name, reply_id)
    UNION ALL
    SELECT
        'universe_exports',
        fetched_at::DATE,
        loaded,
        CASE
            WHEN loaded > 0 THEN 'usable'
            WHEN len([line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line != '']) <= 1 THEN 'empty'
            ELSE 'failed'
        END
    FROM universe_exports
    LEFT JOIN (SELECT export_id, count(*) AS loaded FROM listing_records GROUP BY ALL) USING (export_id)
), calendar AS (
    SELECT source_name, unnest(generate_series(first_day, (SELECT max(fetch_day) FROM outcomes), INTERVAL 1 DAY))::DATE AS fetch_day
    FROM (SELECT source_name, min(fetch_day) AS first_day FROM outcomes GROUP BY ALL)
)
SELECT
    source_name,
    fetch_day,
    count(*) FILTER (outcome = 'usable') AS usable_replies,
    count(*) FILTER (outcome = 'empty') AS empty_replies,
    count(*) FILTER (outcome = 'failed') AS failed_replies,
    count(*) FILTER (outcome = 'clashing') AS clashing_replies,
    coalesce(sum(loaded), 0)::BIGINT AS records
FROM calendar LEFT JOIN outcomes USING (source_name, fetch_day)
GROUP BY source_name, fetch_day
