-- Each transfer event once.
SELECT DISTINCT
    transaction_hash, log_index, token_address, from_address, to_address, value, block_timestamp
FROM token_transfers
