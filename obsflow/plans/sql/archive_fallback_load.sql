WITH wanted AS (
    SELECT city, source, observation_date
    FROM parsed_requests ANTI JOIN weather_observations USING (city, source, observation_date)
    WHERE is_listed AND has_temperature_arrays AND observation_date IS NOT NULL
    GROUP BY ALL HAVING bool_and(has_null_temperature)
), offered AS (
    SELECT * FROM archive_positions WHERE high_temperature_f + low_temperature_f IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, source, observation_date ORDER BY response_id, position
    ) = 1
)
SELECT city, source, observation_date, if(response_id IS NULL, 'UNAVAILABLE', 'FILLED') AS status,
       response_id, high_temperature_f, low_temperature_f, precipitation_inches, weather_code
FROM wanted LEFT JOIN offered USING (city, source, observation_date)
