-- Tokens with transfers but no true flag in the registry.
SELECT
    token_address,
    if(token_address IN (SELECT address FROM contracts), 'unflagged', 'absent') AS status,
    count(*) AS transfers,
    count(DISTINCT to_address) AS receivers,
    min(block_timestamp) AS first_seen,
    max(block_timestamp) AS last_seen
FROM token_transfers
WHERE token_address NOT IN (FROM fungible_tokens UNION FROM nft_collections)
GROUP BY token_address
