-- Numbered transactions with a running balance per address.
SELECT
    address, row_number() OVER lines AS line, transaction_hash, block_timestamp, change,
    sum(change) OVER lines AS balance
FROM (
    SELECT *, if(address = to_address, value, 0) - if(address = from_address, value, 0) AS change
    FROM (
        SELECT *, unnest(list_distinct([from_address, to_address])) AS address
        FROM distinct_transactions WHERE value IS NOT NULL
    )
)
WINDOW lines AS (PARTITION BY address ORDER BY block_timestamp, transaction_index, transaction_hash)
