SELECT row_number() OVER (
           ORDER BY observation_date DESC, city, batch_id, high_temperature_f, low_temperature_f,
                    precipitation_inches, weather_condition
       )::INTEGER AS position,
       city, observation_date, high_temperature_f, low_temperature_f, precipitation_inches,
       weather_condition, batch_id
FROM weather_observations QUALIFY position <= 10
