WITH requests AS (
    SELECT *,
           [high_temperature_f, low_temperature_f, precipitation_inches, weather_code] AS measures
    FROM loadable_requests
), compared AS (
    SELECT *, lag(measures) OVER (PARTITION BY city, source, observation_date ORDER BY request_id)
                  AS previous
    FROM requests
)
SELECT city, source, observation_date, count(*) AS request_count,
       count(*) FILTER (previous IS NOT NULL AND measures IS DISTINCT FROM previous)
           AS revision_count,
       arg_min(high_temperature_f, request_id) AS first_high_f,
       arg_max(high_temperature_f, request_id) AS last_high_f,
       arg_min(measures, request_id) IS DISTINCT FROM arg_max(measures, request_id) AS last_differs
FROM compared GROUP BY city, source, observation_date HAVING revision_count > 0
