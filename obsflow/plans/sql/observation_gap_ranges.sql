WITH present AS (
    SELECT city, source, day, lag(day) OVER (PARTITION BY city, source ORDER BY day) AS before
    FROM dated_observations WHERE day IS NOT NULL AND midpoint IS NOT NULL
)
SELECT city, source, before + 1 AS gap_start, day - 1 AS gap_end, day - before - 1 AS day_count
FROM present WHERE day - before > 1
