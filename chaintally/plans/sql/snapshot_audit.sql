-- A full and a daily run that each saw the rows loaded by its time, against all rows.
SELECT
    asset_class,
    count(*) FILTER (published = due) AS equal,
    count(*) FILTER (published <> due) AS different,
    count(due) FILTER (published IS NULL) AS missing,
    count(published) FILTER (due IS NULL) AS extra
FROM run_times
LEFT JOIN (
    SELECT
        asset_class,
        sum(change)::VARCHAR AS due,
        sum(change) FILTER (
            greatest(loaded_at, registered_at) AT TIME ZONE 'UTC'
            <= greatest(block_date + 1, DATE '2019-04-14') + run_time
        )::VARCHAR AS published
    FROM movements
    JOIN run_times USING (asset_class)
    LEFT JOIN (
        SELECT
            address AS token_address,
            unnest(['fungible', 'nft']) AS asset_class,
            unnest([min(loaded_at) FILTER (is_erc20), min(loaded_at) FILTER (is_erc721)])
                AS registered_at
        FROM contracts GROUP BY address
    ) USING (asset_class, token_address)
    WHERE block_date < DATE '2019-04-15'
    GROUP BY asset_class, address, token_address, token_id
) USING (asset_class)
GROUP BY ALL
