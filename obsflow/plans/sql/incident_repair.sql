WITH damaged AS (
    SELECT city, source, observation_date, count(*) FILTER (midpoint IS NULL) AS rows_removed,
           count(midpoint) > 0 AS has_other
    FROM dated_observations GROUP BY ALL HAVING rows_removed > 0
)
SELECT city, source, observation_date, rows_removed,
       CASE WHEN has_other THEN 'kept_other'
            WHEN raw_event_id IS NULL THEN 'removed'
            ELSE 'reloaded'
       END AS action,
       raw_event_id, high_temperature_f, low_temperature_f, precipitation_inches, weather_code
FROM damaged
LEFT JOIN (SELECT *, false AS has_other FROM first_loadable_events)
    USING (city, source, observation_date, has_other)
