-- Native balances from the exported records.
SELECT subject AS address, sum(value::BIGNUM)::VARCHAR AS balance
FROM records
WHERE feed = 'native' AND subject IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]{1,78}')
GROUP BY ALL
