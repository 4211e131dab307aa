-- The receiver in the latest transfer of each NFT.
SELECT token_address, token_id, to_address AS owner, block_timestamp AS since
FROM nft_transfers
QUALIFY 1 = row_number() OVER (
    PARTITION BY token_address, token_id
    ORDER BY block_timestamp DESC, log_index DESC, transaction_hash DESC, loaded_at DESC
)
