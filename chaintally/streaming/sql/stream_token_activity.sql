-- Activity per token in 24-hour windows that start every six hours.
SELECT
    token_address,
    to_timestamp(first_slot * 21600) AS window_start,
    count(*) AS transfers,
    count(*) FILTER (from_address IN (FROM zero)) AS mints,
    count(DISTINCT to_address) AS receivers
FROM (
    SELECT *, floor(epoch(block_timestamp) / 21600) - unnest(range(4)) AS first_slot
    FROM token_transfers
)
GROUP BY ALL
