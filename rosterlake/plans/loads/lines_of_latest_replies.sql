-- The player lines of each game's latest reply, if that reply is usable.
-- uses: reply_lines
SELECT * FROM reply_lines
WHERE reply_id IN (SELECT arg_max(reply_id, (fetched_at, reply_id)) FROM box_replies GROUP BY game_pk)
