-- Runs of consecutive downloads in which a player is listed alike.
-- uses: listing_records
WITH downloads AS (
    SELECT
        fetched_at AS load_time,
        row_number() OVER (ORDER BY fetched_at) AS download,
        lead(fetched_at) OVER (ORDER BY fetched_at) AS next_time
    FROM (SELECT DISTINCT fetched_at FROM universe_exports)
), listings AS (
    SELECT try_cast(fantasy_id AS BIGINT) AS id, full_name, pro_id, positions, load_time
    FROM listing_records
    WHERE regexp_full_match(fantasy_id, '\d{1,18}')
    QUALIFY row_number() OVER (PARTITION BY id, load_time ORDER BY export_id DESC, record_number DESC) = 1
), runs AS (
    SELECT *, download - row_number() OVER (PARTITION BY id, full_name, pro_id, positions ORDER BY download) AS run
    FROM listings JOIN downloads USING (load_time)
)
SELECT
    id AS fantasy_id,
    (row_number() OVER (PARTITION BY id ORDER BY min(load_time)))::INTEGER AS version,
    full_name, pro_id, positions,
    min(load_time) AS valid_from,
    arg_max_null(next_time, download) AS valid_to
FROM runs
GROUP BY id, full_name, pro_id, positions, run
