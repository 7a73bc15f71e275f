SELECT 'raw_weather_events' AS table_name, count(*) AS row_count,
       count(DISTINCT batch_id) AS batch_count
FROM raw_weather_events
UNION ALL
SELECT 'weather_observations', count(*), count(DISTINCT batch_id) FROM weather_observations
UNION ALL
SELECT 'ingest_runs', count(*), count(DISTINCT batch_id) FROM ingest_runs
UNION ALL
SELECT 'data_quality_results', count(*), count(DISTINCT batch_id) FROM data_quality_results
