-- The native balances that differ with and without the rows that arrived after the next day's run.
SELECT address,
       (sum(amount) FILTER (is_in_time))::VARCHAR AS old_balance,
       sum(amount)::VARCHAR AS new_balance
FROM (
    SELECT address, change::VARCHAR::BIGNUM AS amount,
           loaded_at AT TIME ZONE 'UTC' <= block_date + 1 + TIME '05:30' AS is_in_time
    FROM native_legs
    WHERE block_date < DATE '2019-04-15'
)
GROUP BY address
HAVING old_balance IS DISTINCT FROM new_balance
