-- Inherited NFT id lists plus the transfers since.
SELECT
    address,
    token_address,
    coalesce(string_agg(token_id, ' ' ORDER BY token_id) FILTER (net > 0), '') AS deposit,
    coalesce(string_agg(token_id, ' ' ORDER BY token_id) FILTER (net < 0), '') AS debit
FROM (
    SELECT address, token_address, token_id, sum(change) AS net
    FROM (
        SELECT address, token_address, token_id, change FROM nft_legs
        WHERE block_date >= DATE '2019-02-11' AND block_date < DATE '2019-04-15'
        UNION ALL
        SELECT address, token_address, unnest(list_distinct(regexp_extract_all(deposit, '[^ ]+'))), 1
        FROM opening_nft
        UNION ALL
        SELECT address, token_address, unnest(list_distinct(regexp_extract_all(debit, '[^ ]+'))), -1
        FROM opening_nft
        UNION ALL
        SELECT address, token_address, NULL, 0 FROM opening_nft
    )
    GROUP BY ALL
)
GROUP BY ALL
