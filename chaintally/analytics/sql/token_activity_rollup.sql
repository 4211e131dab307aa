-- Transfers, senders and receivers by token and month, with totals.
SELECT
    ['token_month', 'token', 'month', 'all'][grouping(token, calendar_month) + 1] AS level,
    coalesce(token, '') AS token_address,
    coalesce(calendar_month, '') AS period,
    count(*) AS transfers,
    count(DISTINCT from_address) AS senders,
    count(DISTINCT to_address) AS receivers
FROM (SELECT *, token_address AS token, strftime(block_date, '%Y-%m') AS calendar_month FROM transfers)
GROUP BY CUBE (token, calendar_month)
