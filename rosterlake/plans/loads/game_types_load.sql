-- The entries of the latest reply that has any.
-- uses: reply_objects
SELECT place AS entry_number, item ->> 'id' AS id, item ->> 'description' AS description, fetched_at AS load_time
FROM reply_objects
WHERE source_name = 'game_type_replies'
QUALIFY rank() OVER (ORDER BY fetched_at DESC, reply_id DESC) = 1
