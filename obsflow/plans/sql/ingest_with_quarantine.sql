WITH screened AS (
    SELECT *, nullif(concat_ws(', ',
        CASE WHEN low_temperature_f >= high_temperature_f THEN 'low_temp_below_high_temp' END,
        CASE WHEN precipitation_inches < 0 THEN 'precipitation_not_negative' END), '')
        AS failed_checks
    FROM loadable_requests
)
SELECT request_id, city, source, observation_date,
       CASE WHEN failed_checks IS NOT NULL THEN 'QUARANTINED'
            WHEN stored IS NULL AND request_id = min(request_id) FILTER (failed_checks IS NULL)
                OVER (PARTITION BY city, source, observation_date) THEN 'PUBLISHED'
            ELSE 'SKIPPED'
       END AS disposition,
       failed_checks
FROM screened
LEFT JOIN (SELECT DISTINCT city, source, observation_date, 1 AS stored FROM weather_observations)
    USING (city, source, observation_date)
