-- Figures per city month and per city, in whole millionths so that rounding is exact.
-- The basis is the stored rows, the first landed responses, or the table after an ingest.
WITH rows AS (
    SELECT unnest(['stored', 'ingested']) AS basis, false AS added, city, observation_date,
           high_temperature_f, low_temperature_f, precipitation_inches
    FROM weather_observations
    UNION ALL BY NAME
    SELECT 'landed' AS basis, * FROM first_loadable_requests
    UNION ALL BY NAME
    SELECT 'ingested' AS basis, true AS added, * FROM added_observations
), scaled AS (
    SELECT basis, added, city, observation_date,
           CASE WHEN regexp_matches(observation_date,
                                    '^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])')
                THEN observation_date[:7]
           END AS year_month,
           round(high_temperature_f * 1e6)::HUGEINT AS high,
           round(low_temperature_f * 1e6)::HUGEINT AS low,
           round(precipitation_inches * 1e6)::HUGEINT AS rain
    FROM rows
)
SELECT basis, city, year_month, grouping(year_month) = 1 AS whole_city,
       sign(sum(high + low)) * ((abs(sum(high + low)) + 100000 * count(high + low))
                                // nullif(200000 * count(high + low), 0)) / 10 AS avg_temperature_f,
       sign(max(high)) * ((abs(max(high)) + 50000) // 100000) / 10 AS max_temperature_f,
       sign(min(low)) * ((abs(min(low)) + 50000) // 100000) / 10 AS min_temperature_f,
       sign(sum(rain)) * ((abs(sum(rain)) + 500) // 1000) / 1000 AS total_precipitation_inches,
       count(*) AS observation_count, count(*) FILTER (added) AS rows_added,
       min(observation_date) AS first_date, max(observation_date) AS last_date
FROM scaled
GROUP BY GROUPING SETS ((basis, city, year_month), (basis, city))
