WITH sent_nulls AS (
    SELECT batch_id FROM parsed_bodies
    JOIN raw_weather_events ON origin = 'raw' AND id = raw_event_id
    WHERE has_null_temperature
)
SELECT city, year_month, count(*) AS observation_count,
       count(*) FILTER (midpoint IS NULL) AS damaged_rows,
       count(DISTINCT batch_id) FILTER (midpoint IS NULL) AS damaged_batches,
       count(*) FILTER (midpoint IS NULL AND batch_id IN (SELECT batch_id FROM sent_nulls))
           AS confirmed_rows
FROM dated_observations GROUP BY city, year_month HAVING damaged_rows > 0
