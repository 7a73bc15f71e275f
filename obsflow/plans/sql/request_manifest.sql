WITH places AS (
    SELECT city, timezone,
           [regexp_replace(degrees::DECIMAL(18, 12)::VARCHAR, '(\.\d+?)0*$', '\1')
            FOR degrees IN [latitude, longitude]] AS position
    FROM cities
)
SELECT backfill_id, requested_date, city, is_listed AS known_city,
       'https://' || source || '.example/v1/forecast?latitude=' || position[1]
       || '&longitude=' || position[2]
       || '&daily=temperature_2m_max%2Ctemperature_2m_min%2Cprecipitation_sum%2Cweather_code'
       || '&temperature_unit=fahrenheit&wind_speed_unit=mph&precipitation_unit=inch'
       || '&timezone=' || replace(url_encode(timezone), '%20', '+')
       || '&start_date=' || requested_date || '&end_date=' || requested_date AS request_url
FROM backfill_days LEFT JOIN places USING (city)
