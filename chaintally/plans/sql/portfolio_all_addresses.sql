-- The portfolio of every address.
SELECT * FROM portfolios
