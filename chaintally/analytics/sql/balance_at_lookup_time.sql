-- The native balance at the moment of each search.
SELECT
    lookup_id, searches.address, coalesce(sum(change), 0) AS balance,
    max(block_timestamp) AS last_activity
FROM searches
LEFT JOIN native_legs ON native_legs.address = searches.address AND block_timestamp < requested_at
GROUP BY ALL
