-- The log with the latest fetched row of each transaction in place of the stored one.
-- uses: league_transactions_load
WITH fetched AS (
    SELECT * EXCLUDE (reply_id, entry_number, load_time)
    FROM league_transactions_load
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_time DESC, reply_id DESC, entry_number DESC) = 1
), changes AS (
    SELECT * FROM fetched EXCEPT SELECT * FROM league_transactions
)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM league_transactions), 'updated', 'inserted') AS merge_action
FROM changes
UNION
SELECT *, 'kept' FROM league_transactions ANTI JOIN changes USING (transaction_id)
