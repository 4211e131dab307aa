-- Inherited NFT id lists plus the exported records; an empty list is null.
SELECT
    address,
    token_address,
    string_agg(token_id, ' ' ORDER BY token_id) FILTER (net > 0) AS deposit,
    string_agg(token_id, ' ' ORDER BY token_id) FILTER (net < 0) AS debit
FROM (
    SELECT address, token_address, token_id, sum(change) AS net
    FROM (
        SELECT *, unnest(list_distinct(regexp_extract_all(ids, '[^ ]+'))) AS token_id
        FROM (
            SELECT address, token_address, unnest([deposit, debit]) AS ids, unnest([1, -1]) AS change
            FROM opening_nft
            UNION ALL
            SELECT unnest([to_address, from_address]), subject, value, unnest([1, -1])
            FROM records WHERE feed = 'nft' AND subject IS NOT NULL
        )
    )
    WHERE address IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT address, token_address, NULL, 0 FROM opening_nft
)
GROUP BY ALL
