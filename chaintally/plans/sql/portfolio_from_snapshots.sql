-- The stored snapshots give the same portfolios as the logs.
SELECT * FROM portfolios
