-- One row per object of every reply whose body is a JSON list of flat objects.
WITH replies AS (
    SELECT 'schedule_replies' AS source_name, * FROM schedule_replies
    UNION ALL BY NAME SELECT 'box_replies' AS source_name, * FROM box_replies
    UNION ALL BY NAME SELECT 'transaction_replies' AS source_name, * FROM transaction_replies
    UNION ALL BY NAME SELECT 'game_type_replies' AS source_name, * FROM game_type_replies
), lists AS (
    SELECT * EXCLUDE (body), json_extract(if(json_valid(body), body, NULL), '$[*]') AS items
    FROM replies
), items AS (
    SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INTEGER AS place, unnest(items) AS item
    FROM lists
)
SELECT
    *,
    json_keys(item) AS raw_names,
    [
        lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
            name, '([a-z])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9_]', '', 'g'), '^[0-9]', '_'), '_+', '_', 'g'))
        FOR name IN raw_names
    ] AS api_names
FROM items
QUALIFY bool_and(json_type(item) = 'OBJECT' AND NOT list_has_any(json_type(item, '$.*'), ['OBJECT', 'ARRAY']))
    OVER (PARTITION BY source_name, reply_id)
