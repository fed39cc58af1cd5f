-- Every entry of every usable page under the log's column names.
-- uses: reply_objects
SELECT
    reply_id,
    place AS entry_number,
    try_cast(regexp_extract(item ->> 'transaction_id', '^\d{1,18}$') AS BIGINT) AS transaction_id,
    item ->> 'Date' AS transaction_date,
    item ->> 'Transaction Type' AS transaction_type,
    try_cast(regexp_extract(item ->> 'player_id', '^\d{1,18}$') AS BIGINT) AS player_id,
    item ->> 'Player Name' AS player_name,
    try_cast(regexp_extract(item ->> 'team_id', '^\d{1,18}$') AS BIGINT) AS team_id,
    item ->> 'Team Name' AS team_name,
    item ->> 'From Team' AS from_team,
    try_cast(regexp_extract(item ->> 'Salary', '^\$?(\d{1,9})$', 1) AS INTEGER) AS salary,
    item ->> 'trade_id' AS trade_id,
    item ->> 'auction_id' AS auction_id,
    fetched_at AS load_time
FROM reply_objects
WHERE source_name = 'transaction_replies'
