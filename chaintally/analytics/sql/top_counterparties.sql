-- Each address's five largest counterparties.
SELECT
    address,
    (row_number() OVER (PARTITION BY address ORDER BY sent + received DESC, counterparty))::INTEGER
        AS position,
    counterparty, sent, received
FROM (
    SELECT address, counterparty, sum(sent) AS sent, sum(received) AS received
    FROM (
        SELECT from_address AS address, to_address AS counterparty, value AS sent, 0 AS received
        FROM payments
        UNION ALL
        SELECT to_address, from_address, 0, value FROM payments
    )
    GROUP BY ALL
)
QUALIFY position <= 5
