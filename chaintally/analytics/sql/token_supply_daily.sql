-- Mints, burns and running supply per token and day.
SELECT
    token_address, block_date, mints::VARCHAR AS minted, burns::VARCHAR AS burned,
    (sum(mints - burns) OVER (PARTITION BY token_address ORDER BY block_date))::VARCHAR AS supply
FROM (
    SELECT
        token_address,
        block_date,
        sum(if(from_address IN (FROM zero), amount, 0::BIGNUM)) AS mints,
        sum(if(to_address IN (FROM zero), amount, 0::BIGNUM)) AS burns
    FROM fungible_transfers
    WHERE from_address IN (FROM zero) OR to_address IN (FROM zero)
    GROUP BY ALL
)
