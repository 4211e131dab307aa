-- Each transaction with its token transfers in order.
SELECT
    transaction_hash, loaded_at IS NOT NULL AS found, from_address, to_address, value,
    coalesce(nested, []) AS transfers
FROM distinct_transactions
FULL JOIN (
    SELECT
        transaction_hash,
        list(struct_pack(log_index, token_address, from_address, to_address, value) ORDER BY log_index)
            AS nested
    FROM distinct_transfers
    GROUP BY ALL
) USING (transaction_hash)
