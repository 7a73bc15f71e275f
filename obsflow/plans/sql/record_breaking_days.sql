WITH extremes(city, day, record_type, direction, temperature_f) AS (
    SELECT city, day, 'high', 1, max(high_temperature_f) FROM dated_observations GROUP BY ALL
    UNION ALL
    SELECT city, day, 'low', -1, min(low_temperature_f) FROM dated_observations GROUP BY ALL
), compared AS (
    SELECT *, min((-direction * temperature_f, day)) OVER (
        PARTITION BY city, record_type ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS standing
    FROM extremes WHERE day IS NOT NULL AND temperature_f IS NOT NULL
)
SELECT city, day AS observation_date, record_type, temperature_f,
       -direction * standing[1] AS previous_record_f, standing[2] AS previous_record_date
FROM compared WHERE -direction * temperature_f < standing[1]
