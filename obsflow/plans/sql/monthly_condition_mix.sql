SELECT city, year_month, weather_code,
       coalesce(description, 'Unknown weather code: ' || coalesce(weather_code::VARCHAR, 'None'))
           AS weather_condition,
       count(*) AS observation_count,
       count(*) / sum(count(*)) OVER (PARTITION BY city, year_month) AS share,
       row_number() OVER (PARTITION BY city, year_month ORDER BY count(*) DESC, weather_code) = 1
           AS prevailing
FROM dated_observations LEFT JOIN weather_codes USING (weather_code)
GROUP BY city, year_month, weather_code, description
