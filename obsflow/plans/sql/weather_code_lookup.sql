SELECT coalesce(code_text, 'None') AS code_text, weather_code,
       coalesce(weather_code IN (SELECT weather_code FROM weather_codes), false) AS known,
       weather_condition, count(*) AS request_count
FROM parsed_requests WHERE code_type IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
GROUP BY parsed_requests.code_text, weather_code, weather_condition
