-- NFT id lists after the first daily run, computed from all history.
SELECT
    address,
    token_address,
    coalesce(string_agg(token_id, ' ' ORDER BY token_id) FILTER (net > 0), '') AS deposit,
    coalesce(string_agg(token_id, ' ' ORDER BY token_id) FILTER (net < 0), '') AS debit
FROM (
    SELECT address, token_address, token_id, sum(change) AS net
    FROM nft_legs
    WHERE block_date < DATE '2019-04-15'
    GROUP BY ALL
)
GROUP BY ALL
