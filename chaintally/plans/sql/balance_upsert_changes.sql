-- The fungible balances that one day inserts or changes.
SELECT
    address, token_address, if(old_balance IS NULL, 'insert', 'update') AS change,
    old_balance, new_balance
FROM (
    SELECT
        address,
        token_address,
        (sum(change) FILTER (block_date < DATE '2019-04-14'))::VARCHAR AS old_balance,
        sum(change)::VARCHAR AS new_balance
    FROM fungible_legs
    WHERE block_date < DATE '2019-04-15'
    GROUP BY ALL
)
WHERE old_balance IS DISTINCT FROM new_balance
