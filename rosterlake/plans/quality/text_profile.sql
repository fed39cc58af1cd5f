-- Filled, distinct and most frequent values of each text column of the league tables.
WITH cells AS (
    SELECT 'league_transactions' AS table_name, column_name, value
    FROM league_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        transaction_date, transaction_type, player_name, team_name, from_team, trade_id, auction_id
    ))
    UNION ALL
    SELECT 'player_universe', column_name, value
    FROM player_universe UNPIVOT INCLUDE NULLS (value FOR column_name IN (full_name, fg_id, fg_minor_id, birthday, positions))
)
SELECT
    table_name, column_name,
    sum(frequency)::BIGINT AS value_count,
    count(value) AS unique_count,
    first(value ORDER BY frequency DESC, value) AS top_value,
    nullif(max(frequency), 0) AS top_count
FROM (SELECT *, count(value) AS frequency FROM cells GROUP BY ALL)
GROUP BY table_name, column_name
