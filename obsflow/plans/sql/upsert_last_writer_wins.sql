WITH latest AS (
    SELECT * FROM loadable_requests
    QUALIFY request_id = max(request_id) OVER (PARTITION BY city, source, observation_date)
)
SELECT * EXCLUDE (batch_id, updated_at), NULL::BIGINT AS request_id, 'kept' AS action
FROM weather_observations ANTI JOIN latest USING (city, source, observation_date)
UNION ALL
SELECT city, source, observation_date, high_temperature_f, low_temperature_f,
       precipitation_inches, weather_condition, weather_code, request_id,
       if(stored IS NULL, 'inserted', 'updated')
FROM latest
LEFT JOIN (SELECT DISTINCT city, source, observation_date, 1 AS stored FROM weather_observations)
    USING (city, source, observation_date)
