-- The first delivery of each transaction.
SELECT transaction_hash, block_date, block_timestamp, from_address, to_address, value, loaded_at
FROM distinct_transactions
