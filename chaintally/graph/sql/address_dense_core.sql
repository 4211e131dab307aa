-- The 3-core, by dropping the links of weak addresses until none is weak.
WITH RECURSIVE links AS (
    SELECT from_address AS source, to_address AS target FROM payments
    UNION
    SELECT to_address, from_address FROM payments
),
peeled AS (
    SELECT 0 AS step, source, target, false AS settled FROM links
    UNION ALL
    SELECT step + 1, source, target, bool_and(strong) OVER ()
    FROM (
        SELECT
            *,
            least(count(*) OVER (PARTITION BY source), count(*) OVER (PARTITION BY target)) >= 3
                AS strong
        FROM peeled WHERE NOT settled
    )
    QUALIFY strong
)
SELECT source AS address, count(*) AS core_neighbours FROM peeled WHERE settled GROUP BY ALL
