-- Each raw key of the three feeds with its names and its clashes.
-- uses: reply_objects
SELECT
    source_name, raw_name, api_name,
    lower(regexp_replace(regexp_replace(raw_name, '^(\d)', '_\1'), '[^\pL0-9_]+', '_', 'g')) AS csv_name,
    count(*) AS object_count,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at,
    bool_or(len([name FOR name IN api_names IF name = api_name]) > 1) AS clashes
FROM (SELECT *, unnest(raw_names) AS raw_name, unnest(api_names) AS api_name FROM reply_objects)
WHERE source_name != 'game_type_replies'
GROUP BY source_name, raw_name, api_name
