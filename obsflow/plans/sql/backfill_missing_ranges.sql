WITH missing AS (
    SELECT DISTINCT city, source, day
    FROM backfill_days ANTI JOIN dated_observations USING (city, source, day)
    WHERE is_listed
), islands AS (
    SELECT *, day - row_number() OVER (PARTITION BY city, source ORDER BY day)::INTEGER AS island
    FROM missing
)
SELECT city, source, min(day) AS range_start, max(day) AS range_end, count(*) AS day_count
FROM islands GROUP BY city, source, island
