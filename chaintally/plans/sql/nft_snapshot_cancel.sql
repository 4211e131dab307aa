-- Each holder's inherited id lists as sets, without the ids that stand in both.
SELECT
    address,
    token_address,
    list_sort([id FOR id IN held IF id NOT IN owed]) AS deposit,
    list_sort([id FOR id IN owed IF id NOT IN held]) AS debit,
    len(list_intersect(held, owed)) AS cancelled
FROM (
    SELECT
        address,
        token_address,
        list_distinct(flatten(list(regexp_extract_all(coalesce(deposit, ''), '[^ ]+')))) AS held,
        list_distinct(flatten(list(regexp_extract_all(coalesce(debit, ''), '[^ ]+')))) AS owed
    FROM opening_nft
    GROUP BY ALL
)
