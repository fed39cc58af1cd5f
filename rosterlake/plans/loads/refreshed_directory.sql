-- The directory after a refresh: the latest download with its ids read, if it has any records.
-- uses: player_universe_load
SELECT * FROM player_universe WHERE NOT EXISTS (FROM player_universe_load)
UNION ALL BY NAME
SELECT * EXCLUDE (export_id, record_number) REPLACE (
    if(regexp_full_match(fantasy_id, '[0-9]{1,18}'), fantasy_id, NULL)::BIGINT AS fantasy_id,
    if(regexp_full_match(pro_id, '[0-9]{1,18}'), pro_id, NULL)::BIGINT AS pro_id
)
FROM player_universe_load
