-- Each trade with the longest of all chains of trades that lead to it.
-- uses: valid_transactions
WITH RECURSIVE steps AS (
    SELECT
        if(transaction_type = 'move', trade_id, NULL) AS child,
        lag(child) OVER (PARTITION BY fantasy_id ORDER BY transaction_time, transaction_id) AS parent,
        transaction_time
    FROM valid_transactions
    WHERE transaction_type != 'increase'
), trades AS (
    SELECT child AS trade_id, min(transaction_time) AS trade_time FROM steps WHERE child IS NOT NULL GROUP BY child
), edges AS (
    SELECT DISTINCT parent, child
    FROM steps JOIN trades AS earlier ON earlier.trade_id = parent JOIN trades AS later ON later.trade_id = child
    WHERE earlier.trade_time < later.trade_time
), chains (trade_id, depth, root) AS (
    SELECT trade_id, 1, trade_id FROM trades ANTI JOIN edges ON child = trade_id
    UNION
    SELECT child, depth + 1, root FROM chains JOIN edges ON parent = trade_id
)
SELECT
    trade_id, trade_time,
    (SELECT count(*) FROM edges WHERE child = trade_id) AS parent_count,
    max(depth) AS chain_depth,
    first(root ORDER BY depth DESC, root) AS root_trade_id
FROM trades JOIN chains USING (trade_id)
GROUP BY trade_id, trade_time
