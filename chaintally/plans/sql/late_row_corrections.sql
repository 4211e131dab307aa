-- The net of the rows that arrived after the next day's run.
SELECT *, sum(correction) OVER (PARTITION BY address ORDER BY block_date) AS cumulative
FROM (
    SELECT address, block_date, sum(change) AS correction
    FROM native_legs
    WHERE loaded_at AT TIME ZONE 'UTC' > block_date + 1 + TIME '05:30'
    GROUP BY ALL
)
