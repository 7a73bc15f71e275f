WITH fields AS (
    SELECT [city, source, observation_date]
           || [regexp_replace(value::DECIMAL(24, 9)::VARCHAR, '(\.\d+?)0*$', '\1')
               FOR value IN [high_temperature_f, low_temperature_f, precipitation_inches]]
           || [weather_condition, weather_code::VARCHAR, batch_id,
               strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%d %H:%M:%S')] AS texts
    FROM weather_observations
)
SELECT array_to_string([
    if(regexp_matches(text, '[,"\r\n]'), '"' || replace(text, '"', '""') || '"', coalesce(text, ''))
    FOR text IN texts
], ',') AS line
FROM fields
