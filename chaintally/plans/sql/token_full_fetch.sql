-- All earlier transfers of registered tokens, per class.
SELECT 'fungible' AS asset_class, from_address, to_address, token_address, value FROM transfers
WHERE block_date < DATE '2019-04-14' AND token_address IN (FROM fungible_tokens)
UNION ALL
SELECT 'nft', from_address, to_address, token_address, value FROM transfers
WHERE block_date < DATE '2019-04-14' AND token_address IN (FROM nft_collections)
