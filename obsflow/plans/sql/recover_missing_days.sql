WITH wanted AS (
    SELECT city, source,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE::VARCHAR
               AS observation_date
    FROM dated_observations GROUP BY city, source
    UNION
    SELECT city, source, requested_date FROM raw_weather_events
    UNION
    SELECT city, 'gridvane', requested_date FROM ingest_runs
    WHERE status IN ('FAILED', 'RUNNING')
      AND batch_id NOT IN (SELECT batch_id FROM raw_weather_events)
), due AS (
    SELECT * FROM wanted ANTI JOIN weather_observations USING (city, source, observation_date)
    WHERE city IN (SELECT city FROM cities) AND length(observation_date) = 10
      AND try_cast(observation_date AS DATE)::VARCHAR = observation_date
), answers AS (
    SELECT city, source, observation_date, 'LIVE' AS origin, request_id AS answer_id, 0 AS position,
           high_temperature_f, low_temperature_f, precipitation_inches, weather_code
    FROM loadable_requests WHERE observation_date = requested_date
    UNION ALL
    SELECT city, source, observation_date, 'ARCHIVE', response_id, position,
           high_temperature_f, low_temperature_f, precipitation_inches, weather_code
    FROM archive_positions WHERE is_loadable
)
SELECT city, source, observation_date, coalesce(origin, 'PENDING') AS outcome, answer_id,
       high_temperature_f, low_temperature_f, precipitation_inches, weather_code
FROM due LEFT JOIN answers USING (city, source, observation_date)
QUALIFY row_number() OVER (
    PARTITION BY city, source, observation_date ORDER BY origin DESC, answer_id, position
) = 1
