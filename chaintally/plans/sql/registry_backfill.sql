-- Balances in the tokens that were registered after the snapshot's run.
SELECT address, token_address, sum(change)::VARCHAR AS balance, registered_at
FROM fungible_legs
JOIN (
    SELECT address AS token_address, min(loaded_at) AS registered_at
    FROM contracts WHERE is_erc20 GROUP BY ALL
) USING (token_address)
WHERE block_date < DATE '2019-04-15' AND registered_at > TIMESTAMPTZ '2019-04-15 04:30:00+00'
GROUP BY ALL
