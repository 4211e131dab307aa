-- Fungible balances on which the corrected and the legacy rules differ.
WITH corrected_rules AS (
    SELECT address, token_address, sum(change)::VARCHAR AS corrected
    FROM fungible_legs WHERE block_date < DATE '2019-04-14' GROUP BY ALL
),
legacy_rules AS (
    SELECT to_address AS address, token_address, sum(amount)::VARCHAR AS legacy
    FROM transfers
    WHERE to_address IS NOT NULL AND amount IS NOT NULL AND (
        to_address IN (FROM fungible_tokens)
        OR from_address IN (FROM fungible_tokens) AND block_date < DATE '2019-04-14'
    )
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN legacy IS NULL THEN 'missing' WHEN corrected IS NULL THEN 'extra' ELSE 'different' END
        AS status
FROM corrected_rules FULL JOIN legacy_rules USING (address, token_address)
WHERE corrected IS DISTINCT FROM legacy
