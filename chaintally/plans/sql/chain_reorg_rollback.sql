-- The positions that transactions of orphaned blocks moved, with and without those.
WITH RECURSIVE
links AS (
    SELECT unnest([block_hash, parent_hash]) AS one, unnest([parent_hash, block_hash]) AS other
    FROM blocks WHERE parent_hash IN (SELECT block_hash FROM blocks)
),
relatives AS (
    SELECT block_hash AS member, block_hash FROM blocks
    UNION
    SELECT member, other FROM relatives JOIN links ON one = block_hash
),
standing AS (
    SELECT first(block_hash ORDER BY block_number DESC, block_hash) AS block_hash
    FROM relatives JOIN blocks USING (block_hash) GROUP BY member
    UNION
    SELECT parent_hash FROM standing JOIN blocks USING (block_hash) WHERE parent_hash IS NOT NULL
),
void AS (
    SELECT transaction_hash, true AS is_void
    FROM (
        SELECT unnest(transaction_hashes) AS transaction_hash, block_hash IN (FROM standing) AS stands
        FROM blocks
    )
    GROUP BY transaction_hash HAVING NOT bool_or(stands)
)
SELECT
    as_of, asset_class, address, token_address, token_id,
    sum(change)::VARCHAR AS old_balance,
    sum(change) FILTER (is_void IS NULL)::VARCHAR AS new_balance
FROM movements
JOIN (VALUES (DATE '2019-04-14'), (DATE '2019-04-15')) AS dates (as_of) ON block_date < as_of
LEFT JOIN void USING (transaction_hash)
GROUP BY ALL HAVING bool_or(is_void)
