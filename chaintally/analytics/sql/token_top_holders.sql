-- Each token's ten largest holders.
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
    (row_number() OVER (PARTITION BY token_address ORDER BY holding DESC, address))::INT AS position,
    address, holding::VARCHAR AS balance, holding::DOUBLE / total::DOUBLE AS share
FROM holders JOIN totals USING (token_address)
QUALIFY position <= 10
