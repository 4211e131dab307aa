-- Sale prices per collection and week.
SELECT
    lone.token_address,
    date_trunc('week', paid.block_date)::DATE AS week,
    count(*) AS sales,
    min(paid.value) AS floor_price,
    list_sort(list(paid.value))[(count(*) + 1) // 2] AS median_price,
    sum(paid.value) AS volume
FROM distinct_transactions AS paid
JOIN (
    SELECT * FROM distinct_transfers QUALIFY count(*) OVER (PARTITION BY transaction_hash) = 1
) AS lone USING (transaction_hash)
WHERE paid.value > 0
    AND lone.to_address = paid.from_address
    AND lone.token_address IN (FROM nft_collections)
GROUP BY ALL
