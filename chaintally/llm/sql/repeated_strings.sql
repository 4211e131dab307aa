-- Bytes are handled as pairs of hex digits.
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(digits) // 2 AS n_bytes FROM documents
),
windows AS (
    SELECT
        doc_id,
        unnest(range(n_bytes - 199)) AS start,
        unnest([md5_number(bytes[i + 1:i + 200]) FOR i IN range(n_bytes - 199)]) AS digest
    FROM (SELECT *, unhex(digits) AS bytes FROM texts)
),
repeats AS (
    SELECT doc_id, start, lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1)
),
gaps AS (
    SELECT
        doc_id,
        list([coalesce(covered, 0), start] ORDER BY start)
            FILTER (covered IS NULL OR covered < start) AS before_spans,
        max(start + 200) AS tail
    FROM repeats GROUP BY doc_id
),
remains AS (
    SELECT
        doc_id,
        n_bytes,
        coalesce(len(before_spans), 0) AS n_spans,
        unhex(concat(
            array_to_string([digits[2 * gap[1] + 1:2 * gap[2]] FOR gap IN before_spans], ''),
            digits[2 * coalesce(tail, 0) + 1:]
        )) AS kept
    FROM texts LEFT JOIN gaps USING (doc_id)
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256
FROM remains
