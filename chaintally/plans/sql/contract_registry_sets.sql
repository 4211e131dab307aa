-- One row per registry address.
SELECT
    address,
    coalesce(bool_or(is_erc20), false) AS is_fungible,
    coalesce(bool_or(is_erc721), false) AS is_nft,
    count(is_erc20) + count(is_erc721) = 0 AS undetermined,
    count(DISTINCT is_erc20) = 2 OR count(DISTINCT is_erc721) = 2 AS conflicting,
    count(*) AS listings
FROM contracts
GROUP BY ALL
