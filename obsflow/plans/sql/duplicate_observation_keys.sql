SELECT city, source, observation_date, count(*) AS row_count,
       count(DISTINCT batch_id) AS batch_count,
       count(DISTINCT [high_temperature_f, low_temperature_f, precipitation_inches, weather_code])
           > 1 AS values_differ
FROM weather_observations GROUP BY city, source, observation_date HAVING count(*) > 1
