WITH today AS (
    SELECT strftime(make_timestamp(epoch_us(max(requested_at))), '%Y-%m-%d') AS run_date
    FROM api_responses
), answers AS (
    SELECT * FROM parsed_requests
    WHERE source = 'gridvane' AND requested_date = (SELECT run_date FROM today)
    QUALIFY request_id = min(request_id) OVER (PARTITION BY city)
), runs AS (
    SELECT cities.city, answers.* EXCLUDE (city),
           CASE WHEN has_temperature_arrays IS NOT TRUE THEN 'FAILED'
                WHEN has_null_temperature OR EXISTS (
                    SELECT 1 FROM weather_observations AS stored
                    WHERE stored.city = answers.city AND stored.source = answers.source
                      AND stored.observation_date = answers.observation_date
                ) THEN 'SKIPPED'
                WHEN problem IS NULL THEN 'LOADED'
                ELSE 'FAILED'
           END AS outcome
    FROM cities LEFT JOIN answers ON cities.city = answers.city
)
SELECT city, (SELECT run_date FROM today) AS run_date, request_id, outcome,
       if(outcome = 'LOADED', observation_date, NULL) AS observation_date,
       if(outcome = 'LOADED', high_temperature_f, NULL) AS high_temperature_f,
       if(outcome = 'LOADED', low_temperature_f, NULL) AS low_temperature_f
FROM runs
