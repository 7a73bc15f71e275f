SELECT city, observation_date, high_temperature_f, low_temperature_f,
       round((high_temperature_f::DECIMAL(18, 6) + low_temperature_f::DECIMAL(18, 6)) * 0.5, 1)
           ::DOUBLE AS avg_temperature_f,
       precipitation_inches, weather_condition, weather_code
FROM weather_observations
