SELECT city, observation_date, count(DISTINCT source) AS source_count,
       max(high_temperature_f) - min(high_temperature_f) AS high_spread_f,
       max(low_temperature_f) - min(low_temperature_f) AS low_spread_f,
       first(source ORDER BY high_temperature_f DESC, source) AS warmest_source,
       first(source ORDER BY low_temperature_f, source) AS coldest_source
FROM dated_observations WHERE midpoint IS NOT NULL
GROUP BY city, observation_date HAVING source_count > 1
