WITH attempts AS (
    SELECT *, min(request_id) FILTER (has_all_arrays)
                  OVER (PARTITION BY city, source, requested_date) AS working_id
    FROM parsed_requests
), tried AS (
    SELECT city, source, requested_date, bool_or(has_all_arrays) AS passes, count(*) - 1 AS restarts
    FROM attempts WHERE working_id IS NULL OR request_id <= working_id
    GROUP BY ALL
), walked AS (
    SELECT *, min(day) FILTER (passes IS NOT TRUE) OVER (PARTITION BY backfill_id) AS stopped_at
    FROM backfill_days LEFT JOIN tried USING (city, source, requested_date)
    WHERE is_listed
)
SELECT backfill_id, (1 + coalesce(sum(restarts), 0))::BIGINT AS rounds,
       count(*) FILTER (passes) AS days_done, stopped_at, stopped_at IS NULL AS completed
FROM walked WHERE stopped_at IS NULL OR day <= stopped_at
GROUP BY backfill_id, stopped_at
