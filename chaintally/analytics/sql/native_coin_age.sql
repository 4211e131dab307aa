-- What is left of each day's receipts, oldest spent first.
WITH early AS (SELECT * FROM payments WHERE block_date < DATE '2019-04-15'),
lots AS (
    SELECT to_address AS address, block_date AS received_on, sum(value) AS lot FROM early GROUP BY ALL
),
outgoing AS (SELECT from_address AS address, sum(value) AS spent FROM early GROUP BY ALL)
SELECT
    address,
    received_on,
    least(lot, sum(lot) OVER (PARTITION BY address ORDER BY received_on) - coalesce(spent, 0))
        AS remaining,
    (DATE '2019-04-15' - received_on)::INTEGER AS age_days
FROM lots LEFT JOIN outgoing USING (address)
QUALIFY remaining > 0
