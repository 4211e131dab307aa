-- Fungible balances after the first daily run, computed from all history.
SELECT address, token_address, sum(change)::VARCHAR AS balance
FROM fungible_legs
WHERE block_date < DATE '2019-04-15'
GROUP BY ALL
