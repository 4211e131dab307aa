-- Each address's positive holdings at the price of their token's latest purchase.
WITH payments_made AS (
    FROM transactions WHERE block_date < DATE '2019-04-15'
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY loaded_at) = 1
),
lone_transfers AS (
    FROM (
        FROM transfers WHERE block_date < DATE '2019-04-15'
        QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY loaded_at) = 1
    )
    QUALIFY count(*) OVER (PARTITION BY transaction_hash) = 1
),
prices AS (
    SELECT
        asset_class,
        token_address,
        last(value::DOUBLE / units ORDER BY block_timestamp, transaction_index, transaction_hash)
            AS price
    FROM payments_made
    JOIN (
        SELECT
            transaction_hash, token_address, to_address AS from_address,
            unnest(['fungible', 'nft']) AS asset_class,
            unnest([amount::VARCHAR::DOUBLE, len(ids)]) AS units
        FROM lone_transfers
    ) USING (transaction_hash, from_address)
    WHERE value > 0 AND units > 0
    GROUP BY ALL
),
held AS (
    SELECT asset_class, address, token_address, token_id, sum(change)::VARCHAR::DOUBLE AS net
    FROM movements WHERE block_date < DATE '2019-04-15' GROUP BY ALL HAVING net > 0
)
SELECT
    address,
    coalesce(sum(net) FILTER (asset_class = 'native'), 0) AS native_value,
    coalesce(sum(net * price) FILTER (asset_class = 'fungible'), 0) AS fungible_value,
    coalesce(sum(price) FILTER (asset_class = 'nft'), 0) AS nft_value,
    count(DISTINCT (asset_class, token_address)) FILTER (asset_class <> 'native' AND price IS NULL)
        AS unpriced
FROM held LEFT JOIN prices USING (asset_class, token_address)
GROUP BY address
