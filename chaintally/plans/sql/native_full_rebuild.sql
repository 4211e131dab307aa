-- Native balances of the full run.
SELECT address, sum(change::VARCHAR::BIGNUM)::VARCHAR AS balance
FROM native_legs
WHERE block_date < DATE '2019-04-14'
GROUP BY ALL
