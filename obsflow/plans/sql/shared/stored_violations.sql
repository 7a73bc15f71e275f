WITH keys AS (
    SELECT source, count(*) FILTER (high_temperature_f IS NULL) AS no_high,
           count(*) FILTER (low_temperature_f IS NULL) AS no_low,
           count(*) FILTER (low_temperature_f >= high_temperature_f) AS inverted,
           count(*) FILTER (precipitation_inches < 0) AS negative,
           (count(*) > 1)::BIGINT AS repeated
    FROM weather_observations GROUP BY city, source, observation_date
)
SELECT source, grouping(source) = 1 AS whole_table,
       unnest([1, 2, 3, 4, 5]) AS check_order,
       unnest(['high_temperature_not_null', 'low_temperature_not_null', 'low_temp_below_high_temp',
               'precipitation_not_negative', 'no_duplicate_observations']) AS check_name,
       coalesce(unnest([sum(no_high), sum(no_low), sum(inverted), sum(negative), sum(repeated)]),
                0)::BIGINT AS failed_count
FROM keys GROUP BY ROLLUP (source)
