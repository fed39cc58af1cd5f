-- The failing rows of each standing test.
-- uses: scored_lines, timed_rows
WITH tests (test_name, table_name, failed_rows) AS (
    SELECT 'box_player_not_null', 'box_score', count(*) FROM box_score WHERE player_id IS NULL
    UNION ALL SELECT 'box_date_readable', 'box_score', count(*) FROM scored_lines WHERE game_time IS NULL
    UNION ALL SELECT 'box_key_unique', 'box_score', count(*)
        FROM (FROM box_score QUALIFY count(player_id) OVER (PARTITION BY game_pk, player_id) > 1)
    UNION ALL SELECT 'box_game_known', 'box_score', count(*) FROM box_score ANTI JOIN game_schedule USING (game_pk)
    UNION ALL SELECT 'box_player_known', 'box_score', count(player_id)
        FROM box_score ANTI JOIN player_universe ON player_id = pro_id
    UNION ALL SELECT 'schedule_game_not_null', 'game_schedule', count(*) FROM game_schedule WHERE game_pk IS NULL
    UNION ALL SELECT 'log_date_readable', 'league_transactions', count(*) FROM timed_rows WHERE transaction_time IS NULL
    UNION ALL SELECT 'log_type_accepted', 'league_transactions', count(*) FROM league_transactions
        WHERE coalesce(transaction_type, '') NOT IN ('add', 'add (C)', 'cut', 'cut (C)', 'move', 'increase')
    UNION ALL SELECT 'log_player_known', 'league_transactions', count(player_id)
        FROM league_transactions ANTI JOIN player_universe ON player_id = fantasy_id
    UNION ALL SELECT 'log_from_team_known', 'league_transactions', count(from_team)
        FROM league_transactions AS given ANTI JOIN league_transactions AS named ON given.from_team = named.team_name
    UNION ALL SELECT 'universe_id_unique', 'player_universe', count(*)
        FROM (FROM player_universe QUALIFY count(fantasy_id) OVER (PARTITION BY fantasy_id) > 1)
    UNION ALL SELECT 'universe_pro_id_unique', 'player_universe', count(*)
        FROM (FROM player_universe QUALIFY count(pro_id) OVER (PARTITION BY pro_id) > 1)
), sizes (table_name, checked_rows) AS (
    SELECT 'box_score', count(*) FROM box_score
    UNION ALL SELECT 'game_schedule', count(*) FROM game_schedule
    UNION ALL SELECT 'league_transactions', count(*) FROM league_transactions
    UNION ALL SELECT 'player_universe', count(*) FROM player_universe
)
SELECT test_name, table_name, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM tests JOIN sizes USING (table_name)
