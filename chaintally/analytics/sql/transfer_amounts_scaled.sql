-- Fungible transfers in display units.
SELECT
    transaction_hash, log_index, token_address, code, places AS fraction_digits,
    if(amount < 0, '-', '')
        || if(places = 0, padded, left(padded, -places) || '.' || right(padded, places)) AS amount_text,
    amount_text::DOUBLE AS amount
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(decimals, '[0-9]{1,3}') THEN decimals::INT ELSE 0 END AS places,
        ltrim(amount::VARCHAR, '-') AS digits,
        repeat('0', places + 1 - length(digits)) || digits AS padded
    FROM fungible_transfers LEFT JOIN token_metadata USING (token_address)
)
