-- The first day of every response and raw event, and the first reason why it can't be loaded.
WITH texts AS (
    SELECT DISTINCT 'response' AS origin, request_id AS id, city, source, response_text AS text
    FROM api_responses
    UNION ALL
    SELECT 'raw', raw_event_id, city, source, raw_payload FROM raw_weather_events
), dailies AS (
    SELECT *, coalesce(json_valid(text), false) AS is_json,
           CASE WHEN json_valid(text)
                THEN json_extract(text, if(origin = 'raw', '$.payload.daily', '$.daily'))
           END AS daily,
           '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?' AS number
    FROM texts
), firsts AS (
    SELECT *,
           json_type(daily, '$.time[0]') AS time_type,
           json_type(daily, '$.temperature_2m_max[0]') AS high_type,
           json_type(daily, '$.temperature_2m_min[0]') AS low_type,
           json_type(daily, '$.precipitation_sum[0]') AS rain_type,
           json_type(daily, '$.weather_code[0]') AS code_type,
           daily ->> '$.temperature_2m_max[0]' AS high_text,
           daily ->> '$.temperature_2m_min[0]' AS low_text,
           daily ->> '$.precipitation_sum[0]' AS rain_text,
           daily ->> '$.weather_code[0]' AS code_text
    FROM dailies
), numbers AS (
    SELECT *,
           CASE WHEN time_type = 'VARCHAR' THEN daily ->> '$.time[0]' END AS observation_date,
           CASE WHEN regexp_full_match(high_text, number) THEN high_text::DOUBLE END AS high,
           CASE WHEN regexp_full_match(low_text, number) THEN low_text::DOUBLE END AS low,
           CASE WHEN regexp_full_match(rain_text, number) THEN rain_text::DOUBLE END AS rain,
           CASE WHEN regexp_full_match(code_text, number) THEN code_text::DOUBLE END AS code
    FROM firsts
), judged AS (
    SELECT *, CASE WHEN text IS NULL THEN ['fetch_failed']
                   WHEN NOT is_json THEN ['invalid_json']
                   WHEN json_type(daily) IS DISTINCT FROM 'OBJECT' THEN ['no_daily']
                   WHEN time_type IS NULL THEN ['missing_array', 'time']
                   WHEN high_type IS NULL THEN ['missing_array', 'temperature_2m_max']
                   WHEN low_type IS NULL THEN ['missing_array', 'temperature_2m_min']
                   WHEN high_type = 'NULL' THEN ['null_temperature', 'temperature_2m_max']
                   WHEN low_type = 'NULL' THEN ['null_temperature', 'temperature_2m_min']
                   WHEN rain_type IS NULL THEN ['missing_array', 'precipitation_sum']
                   WHEN code_type IS NULL THEN ['missing_array', 'weather_code']
                   WHEN observation_date IS NULL THEN ['null_time', 'time']
                   WHEN high IS NULL THEN ['not_numeric', 'temperature_2m_max']
                   WHEN low IS NULL THEN ['not_numeric', 'temperature_2m_min']
                   WHEN rain_type != 'NULL' AND rain IS NULL
                        THEN ['not_numeric', 'precipitation_sum']
                   WHEN code_type != 'NULL' AND code IS NULL THEN ['not_numeric', 'weather_code']
              END AS flaw,
           CASE WHEN code = floor(code) THEN try_cast(code AS BIGINT) END AS weather_code
    FROM numbers
)
SELECT origin, id, city, source, observation_date, high AS high_temperature_f,
       low AS low_temperature_f, rain AS precipitation_inches, weather_code, code_text, code_type,
       coalesce(description, 'Unknown weather code: ' || coalesce(code_text, 'None'))
           AS weather_condition,
       is_json, flaw[1] AS problem, flaw[2] AS field,
       coalesce(high_type = 'NULL' OR low_type = 'NULL', false) AS has_null_temperature,
       time_type || high_type || low_type IS NOT NULL AS has_temperature_arrays,
       time_type || high_type || low_type || rain_type || code_type IS NOT NULL AS has_all_arrays
FROM judged LEFT JOIN weather_codes USING (weather_code)
