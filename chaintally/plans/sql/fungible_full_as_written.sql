-- Totals received under the legacy rules.
SELECT to_address AS address, token_address, sum(amount)::VARCHAR AS balance
FROM transfers
WHERE to_address IS NOT NULL AND amount IS NOT NULL AND (
    to_address IN (FROM fungible_tokens)
    OR from_address IN (FROM fungible_tokens) AND block_date < DATE '2019-04-14'
)
GROUP BY ALL
