WITH stored AS (
    SELECT count(*) AS all_rows, count(DISTINCT city) AS all_cities,
           count(DISTINCT (city, year_month)) AS city_months
    FROM dated_observations
)
SELECT unnest(['weather_observations', 'monthly_weather_summary', 'city_weather_dimension'])
           AS export_name,
       unnest([
           'city,source,observation_date,high_temperature_f,low_temperature_f,'
           || 'precipitation_inches,weather_condition,weather_code,batch_id,updated_at',
           'city,year_month,avg_temperature_f,max_temperature_f,min_temperature_f,'
           || 'total_precipitation_inches,observation_count',
           'city,total_observations,first_observation_date,last_observation_date,'
           || 'overall_avg_temperature_f,record_high_f,record_low_f,total_precipitation_inches'
       ]) AS header,
       unnest([all_rows, city_months, all_cities]) AS row_count,
       all_cities AS city_count, all_rows AS observations_covered
FROM stored
