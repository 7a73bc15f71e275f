WITH keys AS (
    SELECT city, source, observation_date, count(*) FILTER (has_null_temperature) AS null_attempts,
           max(requested_at) FILTER (has_null_temperature) AS last_attempt_at,
           min(request_id) FILTER (high_temperature_f + low_temperature_f IS NOT NULL)
               AS resolved_by
    FROM parsed_requests
    WHERE is_listed AND has_temperature_arrays AND observation_date IS NOT NULL
    GROUP BY ALL HAVING null_attempts > 0
), complete AS (
    SELECT DISTINCT city, source, observation_date, 1 AS stored
    FROM dated_observations WHERE midpoint IS NOT NULL
)
SELECT city, source, observation_date,
       if(resolved_by IS NULL AND stored IS NULL, 'PENDING', 'RESOLVED') AS status,
       null_attempts, last_attempt_at, resolved_by
FROM keys LEFT JOIN complete USING (city, source, observation_date)
