-- The journal of fungible transfers.
SELECT
    transaction_hash, log_index, block_timestamp, token_address, side, address,
    change::VARCHAR AS amount
FROM fungible_legs
