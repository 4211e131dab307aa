-- The receiver in the last move of each NFT.
SELECT
    token_address, token_id, to_address AS owner, block_timestamp AS since,
    coalesce(to_address IN (FROM zero), false) AS burned, move AS moves
FROM nft_moves
QUALIFY move = max(move) OVER (PARTITION BY token_address, token_id)
