-- Each box load with its game's entries of the 48 hours before, or with nulls.
SELECT DISTINCT loads.game_pk, loads.load_time, entry_id, status, entry.load_time AS schedule_load_time
FROM (SELECT DISTINCT game_pk, load_time FROM box_score) AS loads
LEFT JOIN game_schedule AS entry
    ON entry.game_pk = loads.game_pk AND entry.load_time BETWEEN loads.load_time - INTERVAL 48 HOUR AND loads.load_time
