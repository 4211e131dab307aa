-- The entries of all readable holdings documents, in display units.
WITH documents AS (
    SELECT *, json_extract(body, '$[*]') AS items
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM portfolio_documents)
    WHERE json_type(body) = 'ARRAY'
),
entries AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS position
    FROM documents
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN items]) AND list_count(items) = len(items)
),
parts AS (
    SELECT
        *,
        item ->> '$.balance_or_id' AS holding,
        CASE
            WHEN asset_class = 'native' THEN 18
            WHEN regexp_full_match(item ->> '$.decimal', '[0-9]{1,3}') THEN (item ->> '$.decimal')::INT
            ELSE 0
        END AS places,
        ltrim(holding, '+-0') AS digits,
        repeat('0', places + 1 - length(digits)) || digits AS padded
    FROM entries
)
SELECT
    document_id, position, address, asset_class, item ->> '$.code' AS code, item ->> '$.name' AS name,
    CASE
        WHEN asset_class NOT IN ('native', 'fungible') THEN holding
        WHEN regexp_full_match(holding, '[+-]?[0-9]{1,78}')
            THEN if(holding LIKE '-%' AND digits <> '', '-', '')
            || if(places = 0, padded, left(padded, -places) || '.' || right(padded, places))
    END AS balance_or_id
FROM parts
