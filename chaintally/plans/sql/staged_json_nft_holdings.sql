-- NFT id lists from the exported records; an empty list is null.
SELECT
    address,
    token_address,
    string_agg(token_id, ' ' ORDER BY token_id) FILTER (net > 0) AS deposit,
    string_agg(token_id, ' ' ORDER BY token_id) FILTER (net < 0) AS debit
FROM (
    SELECT address, token_address, token_id, sum(change) AS net
    FROM (
        SELECT *, unnest([to_address, from_address]) AS address, unnest([1, -1]) AS change
        FROM (
            SELECT
                *,
                subject AS token_address,
                unnest(list_distinct(regexp_extract_all(value, '[^ ]+'))) AS token_id
            FROM records
            WHERE feed = 'nft' AND subject IS NOT NULL
        )
    )
    WHERE address IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
