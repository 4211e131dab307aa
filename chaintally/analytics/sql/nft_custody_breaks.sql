-- NFT moves whose sender isn't the last receiver.
SELECT
    token_address, token_id, transaction_hash, log_index, block_timestamp,
    lag(to_address) OVER (PARTITION BY token_address, token_id ORDER BY move) AS expected_sender,
    from_address AS actual_sender
FROM nft_moves
QUALIFY expected_sender <> actual_sender
