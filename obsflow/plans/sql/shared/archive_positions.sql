WITH arrays AS (
    SELECT response_id, city, source,
           CASE WHEN json_valid(response_text) THEN json_extract(response_text, [
               '$.daily.time', '$.daily.temperature_2m_max', '$.daily.temperature_2m_min',
               '$.daily.precipitation_sum', '$.daily.weather_code'
           ]) END AS five
    FROM archive_responses
), positions AS (
    SELECT *, unnest(range(json_array_length(five[1])::BIGINT))::INTEGER AS position
    FROM arrays
    WHERE [json_type(a) FOR a IN five] = ['ARRAY', 'ARRAY', 'ARRAY', 'ARRAY', 'ARRAY']
      AND len(list_distinct([json_array_length(a) FOR a IN five])) = 1
), elements AS (
    SELECT * EXCLUDE (five), five[1] -> position AS time,
           [CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 THEN text::DOUBLE END
            FOR text IN [five[2] ->> position, five[3] ->> position, five[4] ->> position,
                         five[5] ->> position]] AS measures,
           (five[4] ->> position) IS NULL AS rain_is_null, (five[5] ->> position) IS NULL AS code_is_null
    FROM positions
)
SELECT response_id, position, city, source,
       CASE WHEN json_type(time) = 'VARCHAR' THEN time ->> '$' END AS observation_date,
       measures[1] AS high_temperature_f, measures[2] AS low_temperature_f,
       measures[3] AS precipitation_inches,
       CASE WHEN measures[4] = floor(measures[4]) THEN measures[4]::BIGINT END AS weather_code,
       observation_date IS NOT NULL AND measures[1] + measures[2] IS NOT NULL
           AND (measures[3] IS NOT NULL OR rain_is_null)
           AND (measures[4] IS NOT NULL OR code_is_null) AS is_loadable
FROM elements
