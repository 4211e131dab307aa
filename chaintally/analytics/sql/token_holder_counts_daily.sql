-- Holders, arrivals and departures per token and day.
WITH closings AS (
    SELECT
        token_address, address, block_date,
        sum(sum(change)) OVER (PARTITION BY token_address, address ORDER BY block_date) > 0 AS holds
    FROM fungible_legs
    WHERE address NOT IN (FROM zero)
    GROUP BY token_address, address, block_date
),
turns AS (
    SELECT *, lag(holds, 1, false) OVER (PARTITION BY token_address, address ORDER BY block_date) AS held
    FROM closings
)
SELECT
    token_address, block_date,
    (sum(gained - lost) OVER (PARTITION BY token_address ORDER BY block_date))::BIGINT AS holders,
    gained, lost
FROM (
    SELECT
        token_address, block_date,
        count(*) FILTER (holds AND NOT held) AS gained, count(*) FILTER (held AND NOT holds) AS lost
    FROM (SELECT DISTINCT token_address, block_date FROM fungible_transfers)
    LEFT JOIN turns USING (token_address, block_date)
    GROUP BY ALL
)
