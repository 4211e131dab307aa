-- Connected components, by spreading the least address along the links.
WITH RECURSIVE links AS (
    SELECT from_address AS source, to_address AS target FROM payments
    UNION
    SELECT to_address, from_address FROM payments
),
labels(address, component) USING KEY (address) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT links.target, min(labels.component)
    FROM labels
    JOIN links ON links.source = labels.address
    JOIN recurring.labels AS known ON known.address = links.target
    WHERE labels.component < known.component
    GROUP BY links.target
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
