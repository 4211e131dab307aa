-- Receipts and sends per address and NFT.
SELECT
    address, token_address, token_id,
    count(*) FILTER (change = 1) AS received,
    count(*) FILTER (change = -1) AS sent,
    sum(change)::BIGINT AS net
FROM nft_legs
GROUP BY ALL
