-- Active senders by first week and weeks since.
WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY from_address) AS cohort_week
    FROM (
        SELECT DISTINCT from_address, date_trunc('week', block_date)::DATE AS week
        FROM transactions WHERE from_address IS NOT NULL
    )
)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS active, cohort_size,
    count(*) / cohort_size AS retention
FROM weeks
JOIN (
    SELECT cohort_week, count(DISTINCT from_address) AS cohort_size FROM weeks GROUP BY ALL
) USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
