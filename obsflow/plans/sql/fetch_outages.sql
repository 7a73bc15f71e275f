WITH hours AS (
    SELECT *, fetch_failures + invalid_bodies AS failures, 2 * failures >= request_count AS is_bad
    FROM hourly_fetches
), bad AS (
    SELECT *, (SELECT min(good.hour_start) FROM hours AS good
               WHERE good.source = hours.source AND NOT good.is_bad
                 AND good.hour_start > hours.hour_start) AS recovered_at
    FROM hours WHERE is_bad
)
SELECT source, min(hour_start) AS first_hour, max(hour_start) AS last_hour, recovered_at,
       sum(request_count)::BIGINT AS request_count, sum(failures)::BIGINT AS failed_requests
FROM bad GROUP BY source, recovered_at
