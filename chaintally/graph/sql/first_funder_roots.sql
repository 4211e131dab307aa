-- Chains of first funders, walked down from their roots.
WITH RECURSIVE first_received AS (
    SELECT to_address AS address, from_address AS sender, block_timestamp AS received_at
    FROM payments
    QUALIFY row_number() OVER (PARTITION BY to_address ORDER BY block_timestamp, from_address) = 1
),
first_sent AS (
    SELECT from_address AS address, min(block_timestamp) AS sent_at FROM payments GROUP BY ALL
),
funded AS (
    SELECT address, if(sent_at IS NULL OR received_at < sent_at, sender, NULL) AS funder
    FROM first_received FULL JOIN first_sent USING (address)
),
chains AS (
    SELECT address, funder, address AS root, 0 AS depth FROM funded WHERE funder IS NULL
    UNION ALL
    SELECT funded.address, funded.funder, root, depth + 1
    FROM funded JOIN chains ON funded.funder = chains.address
)
SELECT * FROM chains
