WITH offences(check_name, city, counted) AS (
    SELECT 'temperature_in_range', city, NULL FROM weather_observations
    WHERE least(high_temperature_f, low_temperature_f) < -80
       OR greatest(high_temperature_f, low_temperature_f) > 135
    UNION ALL
    SELECT 'observation_date_is_real', city, NULL FROM dated_observations WHERE day IS NULL
    UNION ALL
    SELECT 'weather_code_is_listed', city, NULL
    FROM weather_observations ANTI JOIN weather_codes USING (weather_code)
    WHERE weather_code IS NOT NULL
    UNION ALL
    SELECT 'city_is_listed', city, NULL FROM weather_observations ANTI JOIN cities USING (city)
    UNION ALL
    SELECT 'one_city_per_batch', city, batch_id FROM weather_observations
    QUALIFY count(DISTINCT city) OVER (PARTITION BY batch_id) > 1
), checks AS (
    SELECT unnest(['temperature_in_range', 'observation_date_is_real', 'weather_code_is_listed',
                   'city_is_listed', 'one_city_per_batch']) AS check_name
)
SELECT check_name,
       if(check_name = 'one_city_per_batch', count(DISTINCT counted), count(city)) AS failed_count,
       count(DISTINCT city) AS cities_affected, if(count(city) = 0, 'PASS', 'FAIL') AS status
FROM checks LEFT JOIN offences USING (check_name) GROUP BY check_name
