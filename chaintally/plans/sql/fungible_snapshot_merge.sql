-- Inherited fungible balances plus the transfers since.
SELECT address, token_address, sum(change)::VARCHAR AS balance
FROM (
    SELECT address, token_address, balance::BIGNUM AS change FROM opening_fungible
    WHERE regexp_full_match(balance, '[+-]?[0-9]{1,78}')
    UNION ALL
    SELECT address, token_address, change FROM fungible_legs
    WHERE block_date >= DATE '2019-02-11' AND block_date < DATE '2019-04-15'
)
GROUP BY ALL
