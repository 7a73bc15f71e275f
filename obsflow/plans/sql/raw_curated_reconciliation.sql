SELECT city, source, observation_date, raw_event_id, count(stored.batch_id) AS stored_rows,
       count(stored.batch_id) FILTER (
           stored.high_temperature_f IS DISTINCT FROM event.high_temperature_f
           OR stored.low_temperature_f IS DISTINCT FROM event.low_temperature_f
           OR stored.precipitation_inches IS DISTINCT FROM event.precipitation_inches
           OR stored.weather_code IS DISTINCT FROM event.weather_code
       ) AS differing_rows,
       CASE WHEN stored_rows = 0 THEN 'MISSING' WHEN differing_rows > 0 THEN 'DIFFERS'
            ELSE 'MATCHES' END AS verdict
FROM first_loadable_events AS event
LEFT JOIN weather_observations AS stored USING (city, source, observation_date)
GROUP BY city, source, observation_date, raw_event_id
