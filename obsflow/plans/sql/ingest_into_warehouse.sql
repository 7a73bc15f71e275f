SELECT * EXCLUDE (batch_id, updated_at), NULL::BIGINT AS request_id FROM weather_observations
UNION ALL
SELECT city, source, observation_date, high_temperature_f, low_temperature_f,
       precipitation_inches, weather_condition, weather_code, request_id
FROM added_observations
