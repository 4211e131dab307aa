-- Circles of payments through three addresses.
WITH flows AS (
    SELECT from_address AS source, to_address AS target, sum(value) AS flow FROM payments GROUP BY ALL
)
SELECT
    ab.source AS address_a, bc.source AS address_b, ca.source AS address_c,
    least(ab.flow, bc.flow, ca.flow) AS circulated
FROM flows AS ab
JOIN flows AS bc ON bc.source = ab.target
JOIN flows AS ca ON ca.source = bc.target AND ca.target = ab.source
WHERE ab.source < bc.source AND ab.source < ca.source
