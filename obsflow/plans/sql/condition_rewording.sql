SELECT weather_code, weather_condition AS old_condition, description AS new_condition,
       count(*) AS rows_changed
FROM weather_observations JOIN weather_codes USING (weather_code)
WHERE weather_condition IS DISTINCT FROM description
GROUP BY ALL
