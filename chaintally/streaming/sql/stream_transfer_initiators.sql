-- Transfers with the transactions that arrived within a day of them.
SELECT
    transaction_hash, log_index, token_address, paid.from_address AS initiator, paid.value AS coin_paid
FROM token_transfers AS moved JOIN native_transactions AS paid USING (transaction_hash)
WHERE abs(epoch_us(moved.loaded_at) - epoch_us(paid.loaded_at)) <= 86400000000
