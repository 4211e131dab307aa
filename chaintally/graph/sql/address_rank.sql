-- PageRank after twenty iterations.
WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS out_degree
    FROM (SELECT DISTINCT from_address AS source, to_address AS target FROM payments)
),
nodes AS (
    SELECT address, count(*) OVER () AS n, address NOT IN (SELECT source FROM edges) AS is_sink
    FROM (SELECT source AS address FROM edges UNION SELECT target FROM edges)
),
scores AS (
    SELECT 0 AS step, address, n, is_sink, 1 / n AS score FROM nodes
    UNION ALL
    SELECT
        step + 1, address, n, is_sink,
        0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + sum(if(is_sink, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT target AS address, sum(score / out_degree) AS received
        FROM scores JOIN edges ON source = scores.address
        GROUP BY target
    ) USING (address)
    WHERE step < 20
)
SELECT address, score FROM scores WHERE step = 20
