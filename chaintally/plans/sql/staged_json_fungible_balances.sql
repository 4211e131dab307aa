-- Fungible balances from the exported records.
SELECT address, subject AS token_address, sum(change)::VARCHAR AS balance
FROM (
    SELECT
        subject,
        unnest([to_address, from_address]) AS address,
        unnest([value::BIGNUM, -(value::BIGNUM)]) AS change
    FROM records
    WHERE feed = 'fungible' AND subject IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]{1,78}')
)
WHERE address IS NOT NULL
GROUP BY ALL
