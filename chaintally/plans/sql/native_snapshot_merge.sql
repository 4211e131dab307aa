-- Inherited native balances plus the transactions since.
SELECT address, sum(change::BIGNUM)::VARCHAR AS balance
FROM (
    SELECT address, if(regexp_full_match(balance, '[+-]?[0-9]{1,78}'), balance, '0') AS change
    FROM opening_native
    UNION ALL
    SELECT address, change::VARCHAR FROM native_legs
    WHERE block_date >= DATE '2019-02-11' AND block_date < DATE '2019-04-15'
)
GROUP BY ALL
