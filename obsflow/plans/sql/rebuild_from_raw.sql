SELECT city, source, observation_date, high_temperature_f, low_temperature_f,
       precipitation_inches, weather_condition, weather_code, batch_id, raw_event_id
FROM first_loadable_events
