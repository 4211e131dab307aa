-- Native balances as validity periods.
SELECT
    address, valid_from, lead(valid_from) OVER days AS valid_to, change,
    sum(change) OVER days AS balance
FROM (SELECT address, block_date AS valid_from, sum(change) AS change FROM native_legs GROUP BY ALL)
WHERE change <> 0
WINDOW days AS (PARTITION BY address ORDER BY valid_from)
