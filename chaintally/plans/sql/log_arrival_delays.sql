-- Per daily run and block date, the rows of its log and how late they came.
SELECT
    log,
    run,
    block_date,
    count(*) AS deliveries,
    count(*) FILTER (loaded_at AT TIME ZONE 'UTC' > block_date + 1 + run_time) AS missed,
    max((epoch_us(loaded_at) - epoch_us(block_timestamp)) // 1000000) AS longest_delay_seconds
FROM (
    SELECT 'native_transactions' AS log, 'native' AS run, block_date, block_timestamp, loaded_at
    FROM transactions
    UNION ALL
    SELECT 'token_transfers', unnest(['fungible', 'nft']), block_date, block_timestamp, loaded_at
    FROM transfers
)
JOIN run_times ON asset_class = run
GROUP BY ALL
