SELECT city, source, observation_date, count(*) AS request_count,
       min(request_id) AS first_request_id, bool_or(stored IS NOT NULL) AS already_stored
FROM loadable_requests
LEFT JOIN (SELECT DISTINCT city, source, observation_date, 1 AS stored FROM weather_observations)
    USING (city, source, observation_date)
GROUP BY ALL
