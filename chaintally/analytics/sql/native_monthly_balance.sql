-- Figures over the 31 closing balances of March 2019.
SELECT
    address,
    (sum(balance)::HUGEINT // 31)::DECIMAL(38, 0) AS average,
    min(balance) AS lowest,
    max(balance) AS highest,
    max_by(balance, closing_date) AS closing
FROM (
    SELECT address, closing_date, sum(if(block_date <= closing_date, change, 0)) AS balance
    FROM (
        SELECT *, DATE '2019-03-01' + unnest(range(31))::INTEGER AS closing_date
        FROM native_legs WHERE block_date < DATE '2019-04-01'
    )
    GROUP BY ALL
)
GROUP BY ALL
