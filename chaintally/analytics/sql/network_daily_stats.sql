-- Daily figures of the native log.
WITH seen AS (
    SELECT *, block_date = min(block_date) OVER (PARTITION BY address) AS is_new
    FROM (SELECT DISTINCT block_date, unnest([from_address, to_address]) AS address FROM transactions)
    WHERE address IS NOT NULL
)
SELECT
    block_date,
    count(*) AS transactions,
    count(*) FILTER (receipt_status = 0) AS failed,
    count(*) FILTER (to_address IS NULL) AS creations,
    coalesce(sum(value), 0) AS volume,
    (SELECT count(*) FROM seen WHERE seen.block_date = logged.block_date) AS active_addresses,
    (SELECT count(*) FROM seen WHERE seen.block_date = logged.block_date AND is_new) AS new_addresses,
    list_sort(list(gas_price))[(count(gas_price) + 1) // 2] AS median_gas_price
FROM transactions AS logged
GROUP BY block_date
