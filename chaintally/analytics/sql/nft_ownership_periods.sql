-- One ownership period per NFT move.
SELECT
    token_address, token_id, move AS period, to_address AS owner, block_timestamp AS held_from,
    lead(block_timestamp) OVER (PARTITION BY token_address, token_id ORDER BY move) AS held_to,
    to_address IS NOT NULL
        AND move > min(move) OVER (PARTITION BY token_address, token_id, to_address) AS returned
FROM nft_moves
