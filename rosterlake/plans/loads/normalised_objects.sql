-- The objects of replies without clashing keys, as maps under normalised names.
-- uses: reply_objects
SELECT *, map(api_names, json_extract_string(item, '$.*')) AS fields
FROM (
    SELECT * FROM reply_objects
    QUALIFY bool_and(list_unique(api_names) = len(api_names)) OVER (PARTITION BY source_name, reply_id)
)
