-- Token pairs with similar audiences, by comparing all that share an address.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY token_address) AS size
    FROM (SELECT DISTINCT token_address, to_address FROM token_transfers WHERE to_address IS NOT NULL)
)
SELECT token_a, token_b, shared, shared / (sizes - shared) AS similarity
FROM (
    SELECT
        one.token_address AS token_a, other.token_address AS token_b,
        one.size + other.size AS sizes, count(*) AS shared
    FROM members AS one JOIN members AS other USING (to_address)
    WHERE one.token_address < other.token_address
    GROUP BY ALL
)
WHERE shared >= 5 AND 5 * shared >= sizes - shared
