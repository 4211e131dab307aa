-- The thousand largest native balances.
SELECT
    (row_number() OVER (ORDER BY balance DESC, address))::INTEGER AS position, address, balance,
    balance::DOUBLE / 1e18 AS coins, balance::DOUBLE / (sum(balance) OVER ())::DOUBLE AS share
FROM (
    SELECT address, sum(change) AS balance
    FROM native_legs WHERE block_date < DATE '2019-04-15' GROUP BY ALL
)
WHERE balance > 0
QUALIFY position <= 1000
