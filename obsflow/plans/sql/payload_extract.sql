SELECT request_id, city, source, observation_date, high_temperature_f, low_temperature_f,
       precipitation_inches, weather_code,
       high_temperature_f + low_temperature_f IS NOT NULL AS passes_guard
FROM parsed_requests
