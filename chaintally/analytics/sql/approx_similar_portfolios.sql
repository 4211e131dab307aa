-- Address pairs with similar tokens, by comparing all that share a token.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY to_address) AS size
    FROM (SELECT DISTINCT token_address, to_address FROM token_transfers WHERE to_address IS NOT NULL)
    QUALIFY size >= 5
)
SELECT address_a, address_b, shared / (sizes - shared) AS similarity
FROM (
    SELECT
        one.to_address AS address_a, other.to_address AS address_b,
        one.size + other.size AS sizes, count(*) AS shared
    FROM members AS one JOIN members AS other USING (token_address)
    WHERE one.to_address < other.to_address
    GROUP BY ALL
)
WHERE 5 * shared >= 4 * (sizes - shared)
