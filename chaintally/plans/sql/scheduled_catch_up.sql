-- Per run date, the positions that are new or have another balance than the day before.
WITH legs AS (
    SELECT
        block_date, 'native' AS asset_class, address, '' AS token_address, '' AS token_id,
        change::VARCHAR::BIGNUM AS change
    FROM native_legs
    UNION ALL
    SELECT block_date, 'fungible', address, token_address, '', change FROM fungible_legs
    UNION ALL
    SELECT block_date, 'nft', address, token_address, token_id, change::BIGNUM FROM nft_legs
),
snapshots AS (
    SELECT as_of, asset_class, address, token_address, token_id, sum(change)::VARCHAR AS balance
    FROM (SELECT *, DATE '2019-04-14' + unnest([0, 1, 2, 3]) AS as_of FROM legs)
    WHERE block_date < as_of
    GROUP BY ALL
)
SELECT * FROM snapshots
QUALIFY balance IS DISTINCT FROM
    lag(balance) OVER (PARTITION BY asset_class, address, token_address, token_id ORDER BY as_of)
