-- Sessions of senders over the whole log.
WITH marked AS (
    SELECT
        *,
        block_timestamp - lag(block_timestamp) OVER (PARTITION BY from_address ORDER BY block_timestamp)
            > INTERVAL 30 MINUTES AS begins
    FROM native_transactions
    WHERE from_address IS NOT NULL
)
SELECT
    from_address AS address, min(block_timestamp) AS first_at, max(block_timestamp) AS last_at,
    count(*) AS transactions, coalesce(sum(value), 0) AS value_sent
FROM (
    SELECT
        *, count(*) FILTER (begins) OVER (PARTITION BY from_address ORDER BY block_timestamp) AS burst
    FROM marked
)
GROUP BY from_address, burst
