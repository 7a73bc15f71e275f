WITH judged AS (
    SELECT *, nullif(concat_ws(', ',
               if(high_temperature_f IS NULL, 'high_temperature_not_null', NULL),
               if(low_temperature_f IS NULL, 'low_temperature_not_null', NULL),
               if(low_temperature_f >= high_temperature_f, 'low_temp_below_high_temp', NULL),
               if(precipitation_inches < 0, 'precipitation_not_negative', NULL)), '') AS broken
    FROM weather_observations
), moved AS (
    SELECT * FROM judged
    QUALIFY broken IS NOT NULL OR row_number() OVER (
        PARTITION BY city, source, observation_date, broken
        ORDER BY updated_at, batch_id, high_temperature_f, low_temperature_f, precipitation_inches
    ) > 1
)
SELECT moved.city, source, observation_date, high_temperature_f, low_temperature_f,
       precipitation_inches, batch_id, coalesce(broken, 'no_duplicate_observations') AS failed_checks,
       run_type, status AS run_status
FROM moved LEFT JOIN ingest_runs USING (batch_id)
