-- Concentration of ownership per token.
WITH holders AS (
    SELECT token_address, address, sum(change) AS holding
    FROM fungible_legs
    WHERE block_date < DATE '2019-04-15' AND address NOT IN (FROM zero)
    GROUP BY ALL
    HAVING holding > 0
),
totals AS (SELECT token_address, sum(holding) AS total FROM holders GROUP BY ALL)
SELECT
    token_address,
    count(*) AS holders,
    total::VARCHAR AS held,
    sum(pow(holding::DOUBLE / total::DOUBLE, 2)) AS concentration,
    1 + count(*) FILTER (so_far + so_far <= total) AS majority_holders
FROM (
    SELECT *, sum(holding) OVER (PARTITION BY token_address ORDER BY holding DESC, address) AS so_far
    FROM holders JOIN totals USING (token_address)
)
GROUP BY ALL
