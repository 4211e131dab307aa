-- Fungible balances of the full run.
SELECT address, token_address, sum(change)::VARCHAR AS balance
FROM fungible_legs
WHERE block_date < DATE '2019-04-14'
GROUP BY ALL
