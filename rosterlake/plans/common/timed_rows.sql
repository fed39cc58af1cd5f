-- Every log row with its time.
SELECT
    *,
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}Z')
        AND transaction_date >= '0001' THEN try_cast(transaction_date AS TIMESTAMP)
    END AS transaction_time
FROM league_transactions
