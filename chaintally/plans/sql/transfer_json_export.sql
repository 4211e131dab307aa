-- The exported columns, and how many of them each line has.
SELECT
    from_address, to_address, token_address, value,
    list_count([from_address, to_address, token_address, value])::INTEGER AS members
FROM token_transfers
