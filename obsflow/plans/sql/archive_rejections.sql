WITH bodies AS (
    SELECT *, CASE WHEN json_valid(response_text) THEN response_text -> '$.daily' END AS daily,
           ['time', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum',
            'weather_code'] AS names
    FROM archive_responses
), judged AS (
    SELECT *, coalesce(json_type(daily) = 'OBJECT', false) AS has_daily,
           [name FOR name IN names
            IF json_type(json_extract(daily, name)) IS DISTINCT FROM 'ARRAY'][1] AS absent,
           [name FOR name IN names
            IF json_array_length(daily, name) != json_array_length(daily, 'time')][1] AS uneven
    FROM bodies
)
SELECT response_id, city, source,
       CASE WHEN response_text IS NULL THEN 'fetch_failed'
            WHEN NOT json_valid(response_text) THEN 'invalid_json'
            WHEN NOT has_daily THEN 'no_daily'
            WHEN absent IS NOT NULL THEN 'missing_array'
            WHEN uneven IS NOT NULL THEN 'uneven_arrays'
       END AS problem,
       CASE WHEN has_daily THEN coalesce(absent, uneven) END AS field
FROM judged WHERE problem IS NOT NULL
