WITH days AS (
    SELECT backfill_id, day,
           make_timestamp(epoch_us(submitted_at))::DATE - day BETWEEN 0 AND 35 AS covered
    FROM backfill_days JOIN backfill_requests USING (backfill_id) WHERE is_listed
)
SELECT backfill_id,
       CASE WHEN first_day IS NULL OR last_day IS NULL THEN 'INVALID_DATES'
            WHEN NOT is_listed THEN 'UNKNOWN_CITY'
            WHEN first_day > last_day THEN 'EMPTY'
            WHEN bool_and(covered) THEN 'AVAILABLE'
            WHEN bool_or(covered) THEN 'PARTIAL'
            ELSE 'UNAVAILABLE'
       END AS verdict,
       count(day) AS days_requested, count(day) FILTER (covered) AS days_available,
       min(day) FILTER (covered) AS first_available, max(day) FILTER (covered) AS last_available
FROM dated_backfills LEFT JOIN days USING (backfill_id)
GROUP BY backfill_id, first_day, last_day, is_listed
