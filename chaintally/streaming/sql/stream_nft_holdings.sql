-- NFT positions that haven't cancelled.
SELECT address, token_address, token_id, sum(change)::BIGINT AS net
FROM nft_legs
GROUP BY ALL
HAVING net <> 0
