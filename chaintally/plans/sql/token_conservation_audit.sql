-- Per token, the sum of its balances and its one-sided transfers.
WITH moved AS (
    SELECT
        token_address,
        count(*) AS transfers,
        sum(amount) FILTER (from_address IS NULL AND to_address IS NOT NULL) AS from_nobody,
        sum(amount) FILTER (to_address IS NULL AND from_address IS NOT NULL) AS to_nobody
    FROM fungible_transfers
    GROUP BY ALL
),
held AS (
    SELECT
        token_address,
        sum(balance) AS balance_sum,
        count(*) FILTER (balance < 0 AND address NOT IN (FROM zero)) AS negative_holders
    FROM (SELECT token_address, address, sum(change) AS balance FROM fungible_legs GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    token_address,
    transfers,
    coalesce(balance_sum::VARCHAR, '0') AS balance_sum,
    coalesce(from_nobody::VARCHAR, '0') AS from_nobody,
    coalesce(to_nobody::VARCHAR, '0') AS to_nobody,
    coalesce(negative_holders, 0) AS negative_holders
FROM moved LEFT JOIN held USING (token_address)
