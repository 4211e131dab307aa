-- Inherited native balances plus the exported records.
SELECT address, sum(change::BIGNUM)::VARCHAR AS balance
FROM (
    SELECT address, if(regexp_full_match(balance, '[+-]?[0-9]{1,78}'), balance, '0') AS change
    FROM opening_native
    UNION ALL
    SELECT subject, value FROM records
    WHERE feed = 'native' AND subject IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]{1,78}')
)
GROUP BY ALL
