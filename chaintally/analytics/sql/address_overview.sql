-- Activity per address over both logs.
SELECT
    address,
    count(*) FILTER (token_address IS NULL AND address = from_address) AS sent,
    count(*) FILTER (token_address IS NULL AND address = to_address) AS received,
    count(token_address) AS transfers,
    count(DISTINCT token_address) AS tokens,
    min(block_timestamp) AS first_seen,
    max(block_timestamp) AS last_seen,
    address IN (SELECT address FROM contracts) AS is_contract
FROM (
    SELECT *, unnest(list_distinct([from_address, to_address])) AS address
    FROM (
        SELECT from_address, to_address, block_timestamp, token_address FROM token_transfers
        UNION ALL
        SELECT from_address, to_address, block_timestamp, NULL FROM native_transactions
    )
)
GROUP BY address
