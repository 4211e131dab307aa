-- Faulty transfers with their faults.
SELECT
    transaction_hash, log_index, token_address, value,
    list_filter([
        if(from_address IS NULL, 'no_sender', NULL),
        if(to_address IS NULL, 'no_receiver', NULL),
        if(value IS NULL, 'no_value', NULL),
        if(fungible AND value IS NOT NULL AND amount IS NULL, 'bad_amount', NULL),
        if(nft AND len(ids) = 0, 'no_ids', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults
FROM (
    SELECT
        *,
        token_address IN (FROM fungible_tokens) AS fungible,
        token_address IN (FROM nft_collections) AS nft
    FROM transfers
)
WHERE len(faults) > 0
