-- Every observation with its day, if that is a real date, and with its month.
SELECT *,
       CASE WHEN regexp_full_match(observation_date, '\d{4}-\d\d-\d\d')
                 AND observation_date >= '0001'
            THEN try_cast(observation_date AS DATE)
       END AS day,
       CASE WHEN regexp_matches(observation_date, '^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])')
            THEN observation_date[:7]
       END AS year_month,
       (high_temperature_f + low_temperature_f) / 2 AS midpoint
FROM weather_observations
