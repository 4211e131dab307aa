WITH worded AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id::VARCHAR AS id, text FROM documents
        UNION ALL
        SELECT true, item_id::VARCHAR, text FROM benchmark
    )
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND words <> []),
windows AS (
    SELECT
        is_item,
        id,
        width,
        unnest(range(len(words) - width + 1)) AS start,
        unnest([
            array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)
        ]) AS passage
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT own.id, item.id AS item, unnest(range(own.start, own.start + own.width)) AS word
        FROM windows AS own JOIN windows AS item USING (passage)
        WHERE item.is_item AND NOT own.is_item
    )
    GROUP BY id
)
SELECT
    id::BIGINT AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(list_count(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
