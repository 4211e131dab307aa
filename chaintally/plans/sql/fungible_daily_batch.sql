-- Inherited fungible balances plus the exported records.
SELECT address, token_address, sum(if(is_debit, -(value::BIGNUM), value::BIGNUM))::VARCHAR AS balance
FROM (
    SELECT address, token_address, balance AS value, false AS is_debit FROM opening_fungible
    UNION ALL
    SELECT unnest([to_address, from_address]), subject, value, unnest([false, true])
    FROM records WHERE feed = 'fungible' AND subject IS NOT NULL
)
WHERE address IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]{1,78}')
GROUP BY ALL
