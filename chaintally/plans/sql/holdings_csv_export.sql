-- Named NFT holdings, with null for empty text.
SELECT nullif(COLUMNS(*), '')
FROM (
    SELECT address, token_address, deposit, debit, code, name
    FROM opening_nft LEFT JOIN token_metadata USING (token_address)
)
