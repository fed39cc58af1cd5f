-- The records of the latest download.
-- uses: listing_records
SELECT * FROM listing_records WHERE load_time = (SELECT max(fetched_at) FROM universe_exports)
