-- One JSON document per address and asset class. Merging into {} drops null members.
WITH held AS (
    SELECT address, 'native' AS asset_class, '' AS token_address, balance AS holding
    FROM opening_native
    UNION ALL
    SELECT address, 'fungible', token_address, balance FROM opening_fungible
    UNION ALL
    SELECT address, 'nft', token_address, deposit FROM opening_nft
),
objects AS (
    SELECT held.*, json_merge_patch('{}', json_object(
        'code', if(asset_class = 'native', 'COIN', code),
        'name', if(asset_class = 'native', 'Native coin', name),
        'balance_or_id', holding,
        'decimal', if(asset_class = 'fungible', decimals, NULL)
    ))::VARCHAR AS item
    FROM held LEFT JOIN token_metadata USING (token_address)
    WHERE holding IS NOT NULL
)
SELECT
    address, asset_class, count(*) AS entries,
    '[' || string_agg(item, ',' ORDER BY token_address, holding) || ']' AS payload
FROM objects
GROUP BY ALL
