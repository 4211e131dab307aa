-- Native balances after fees, without failed transfers and repeats.
SELECT
    address,
    coalesce(sum(value * sign) FILTER (receipt_status IS DISTINCT FROM 0), 0) AS transfer_net,
    coalesce(sum(gas_price::HUGEINT * receipt_gas_used) FILTER (sign = -1), 0)::DECIMAL(38, 0) AS fees,
    transfer_net - fees AS balance
FROM (
    SELECT *, unnest([to_address, from_address]) AS address, unnest([1, -1]) AS sign
    FROM distinct_transactions
    WHERE block_date < DATE '2019-04-14'
)
WHERE address IS NOT NULL
GROUP BY address
