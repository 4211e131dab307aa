-- Native balances after two undisturbed daily runs.
SELECT address, DATE '2019-04-16' AS as_of, sum(change::VARCHAR::BIGNUM)::VARCHAR AS balance
FROM native_legs
WHERE block_date < DATE '2019-04-16'
GROUP BY ALL
