-- The verdict on every exported record.
SELECT
    record_id,
    feed,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN subject IS NULL OR value IS NULL THEN 'incomplete'
        WHEN feed IN ('native', 'fungible') AND NOT regexp_full_match(value, '[+-]?[0-9]{1,78}')
            THEN 'bad_amount'
        ELSE 'accepted'
    END AS status,
    subject,
    value
FROM records
