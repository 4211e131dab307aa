-- The ends of all trails of ever later payments from the busiest sender.
WITH RECURSIVE origin AS (
    SELECT from_address FROM payments GROUP BY ALL ORDER BY count(*) DESC, from_address LIMIT 1
),
trails AS (
    SELECT to_address AS address, 1 AS hops, min(block_timestamp) AS ends_at
    FROM payments WHERE from_address IN (FROM origin) GROUP BY to_address
    UNION ALL
    SELECT to_address, hops + 1, min(block_timestamp)
    FROM trails JOIN payments ON from_address = address AND block_timestamp > ends_at
    GROUP BY to_address, hops
)
SELECT address, min(hops) AS hops, min(ends_at) AS first_reached
FROM trails
WHERE address NOT IN (FROM origin)
GROUP BY ALL
