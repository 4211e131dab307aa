-- Ids received after a full and a daily run under the legacy rules.
SELECT address, token_address, string_agg(token_id, ' ' ORDER BY token_id) AS deposit, '' AS debit
FROM (
    SELECT DISTINCT to_address AS address, token_address, unnest(ids) AS token_id
    FROM transfers
    WHERE to_address IS NOT NULL AND (
        to_address IN (FROM nft_collections)
        OR from_address IN (FROM nft_collections) AND block_date < DATE '2019-04-15'
    )
)
GROUP BY ALL
