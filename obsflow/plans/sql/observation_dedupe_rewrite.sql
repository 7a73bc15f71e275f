SELECT *, count(*) OVER (PARTITION BY city, source, observation_date) - 1 AS rows_removed
FROM weather_observations
QUALIFY row_number() OVER (
    PARTITION BY city, source, observation_date
    ORDER BY updated_at, batch_id, high_temperature_f, low_temperature_f, precipitation_inches,
             weather_code, weather_condition
) = 1
