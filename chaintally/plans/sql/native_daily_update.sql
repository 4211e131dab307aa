-- Native balances after the first daily run, computed from all history.
SELECT address, sum(change::VARCHAR::BIGNUM)::VARCHAR AS balance
FROM native_legs
WHERE block_date < DATE '2019-04-15'
GROUP BY ALL
