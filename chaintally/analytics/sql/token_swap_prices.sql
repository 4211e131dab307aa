-- Weekly prices and volumes of the transactions that trade one token for another.
WITH sides AS (
    FROM (FROM distinct_transfers QUALIFY count(*) OVER (PARTITION BY transaction_hash) = 2)
    WHERE amount::VARCHAR::DOUBLE > 0 AND from_address <> to_address
        AND token_address IN (FROM fungible_tokens)
),
swaps AS (
    SELECT
        base.*,
        quote.token_address AS quote_token,
        quote.amount AS quote_amount,
        quote.amount::VARCHAR::DOUBLE / base.amount::VARCHAR::DOUBLE AS price
    FROM sides AS base JOIN sides AS quote USING (transaction_hash)
    WHERE base.token_address < quote.token_address
        AND base.from_address = quote.to_address AND base.to_address = quote.from_address
)
SELECT
    token_address AS base_token,
    quote_token,
    date_trunc('week', block_date)::DATE AS week,
    count(*) AS swaps,
    first(price ORDER BY block_timestamp, log_index, transaction_hash) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY block_timestamp, log_index, transaction_hash) AS close_price,
    sum(amount)::VARCHAR AS base_volume,
    sum(quote_amount)::VARCHAR AS quote_volume
FROM swaps
GROUP BY ALL
