-- Per token position and block date, the movements that came after their day's run.
SELECT
    asset_class, address, token_address, token_id, block_date,
    sum(change)::VARCHAR AS correction,
    sum(sum(change)) OVER (
        PARTITION BY asset_class, address, token_address, token_id ORDER BY block_date
    )::VARCHAR AS cumulative
FROM movements JOIN run_times USING (asset_class)
WHERE asset_class <> 'native' AND loaded_at AT TIME ZONE 'UTC' > block_date + 1 + run_time
GROUP BY asset_class, address, token_address, token_id, block_date
