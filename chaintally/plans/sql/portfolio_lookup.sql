-- The portfolio of every address that was searched for.
SELECT *
FROM (SELECT address, count(*) AS lookups FROM searches GROUP BY ALL)
JOIN portfolios USING (address)
