-- Fungible balances over the whole log.
SELECT address, token_address, sum(change)::VARCHAR AS balance FROM fungible_legs GROUP BY ALL
