-- Native balances over the whole log.
SELECT
    address, sum(change::VARCHAR::BIGNUM)::VARCHAR AS balance, max(block_timestamp) AS last_activity
FROM native_legs
GROUP BY ALL
