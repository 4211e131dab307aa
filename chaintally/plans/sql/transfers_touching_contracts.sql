-- Transfers from or to a fungible token's contract.
SELECT
    transaction_hash, log_index, token_address, from_address, to_address, value,
    CASE WHEN is_from AND is_to THEN 'both' WHEN is_from THEN 'from' ELSE 'to' END AS matched
FROM (
    SELECT
        *,
        from_address IN (FROM fungible_tokens) AS is_from,
        to_address IN (FROM fungible_tokens) AS is_to
    FROM transfers
)
WHERE block_date < DATE '2019-04-14' AND (is_from OR is_to)
